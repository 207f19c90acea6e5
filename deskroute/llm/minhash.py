"""Near-duplicate detection with b-bit MinHash (Li and König, 2010).

Documents that share an LSH band are candidate pairs. Their similarity is estimated with a popcount
over packed signatures, which store only the low bits of each MinHash value. Pairs that could
plausibly meet the threshold form candidate groups. Only the texts in those groups are shuffled, to
verify each pair against its full shingle sets.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, sha2, unhex

from deskroute.llm.arrays import (
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_starts,
)
from deskroute.llm.components import connected_components
from deskroute.llm.salting import SaltedKey
from deskroute.llm.texts import (
    NOT_WHITESPACE,
    Texts,
    select_id_and_text,
    split_words,
    slice_text_batches,
)
from deskroute.llm.tiles import find_spanning_edges
from deskroute.runtime.sizing import broadcast_if_small
from deskroute.runtime.workspace import materialize

# Prune pairs whose estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5

# Text bytes per batch, sized so the shingle hashes stay in CPU cache across all permutations.
_SKETCH_BYTES = 2**19

_BITSET_WORDS_PER_BATCH = 2**20


@dataclass(frozen=True)
class BBitMinHash:
    """Parameters and comparison functions for b-bit MinHash.

    With the default bands, the false negative rate is 4e-6 at a similarity of exactly 0.75 and
    4e-9 at 0.8. Each task compares at most two blocks of signatures or shingles at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 64
    band_rows: int = 6
    bits: int = 2
    block_signatures: int = 2048
    block_shingles: int = 2**19

    @property
    def minima(self) -> int:
        return self.bands * self.band_rows

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with ``n_shingles``, the packed ``signature`` and ``band_keys``."""
        multipliers = splitmix64(np.arange(self.minima)).astype(np.uint32) | 1
        for batch in slice_text_batches(batches, _SKETCH_BYTES):
            shingles, offsets, hashes = self._shingle_sets(batch["text"])
            values, non_empty = (
                hashes.astype(np.uint32)[shingles] | 1,
                np.diff(offsets) > 0,
            )
            starts = offsets[:-1][non_empty]
            min_hashes = np.zeros((len(non_empty), self.minima), np.uint32)
            min_hashes[non_empty] = np.stack(
                [
                    np.minimum.reduceat(values * factor, starts)
                    for factor in multipliers
                ],
                axis=1,
            )
            mixed_hashes = splitmix64(min_hashes + (np.arange(self.minima) << 32))
            band_keys = (
                mixed_hashes.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
            )
            yield (
                batch.drop_columns("text")
                .append_column("n_shingles", pa.array(np.diff(offsets)))
                .append_column("signature", self._pack(mixed_hashes))
                .append_column(
                    "band_keys",
                    to_list_array(np.arange(len(offsets)) * self.bands, band_keys),
                )
            )

    def estimator(self, signatures: pa.Array) -> Callable:
        """Return a function that estimates Jaccard similarity for pairs of row indices."""
        planes = (
            Texts.of(signatures)
            .data.view(np.uint64)
            .reshape(len(signatures), self.bits, -1)
        )
        collision_prob = 2.0**-self.bits

        def estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mismatch_bits = np.bitwise_or.reduce(planes[left] ^ planes[right], axis=1)
            match_rate = 1 - np.bitwise_count(mismatch_bits).sum(axis=1) / self.minima
            return (match_rate - collision_prob) / (1 - collision_prob)

        return estimate

    def plausible_pairs(self, signatures: pa.Array) -> Callable:
        estimate = self.estimator(signatures)
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.minima) / (
            1 - collision_prob
        )
        min_estimate = self.threshold - _STANDARD_ERRORS * std_error
        return lambda left, right: estimate(left, right) >= min_estimate

    def confirmed_pairs(self, texts: pa.Array) -> Callable:
        """Return a predicate that checks exact Jaccard similarity against the threshold.

        Each shingle set is stored as a bitset over the shingles that occur in at least two texts.
        """
        shingles, offsets, _ = self._shingle_sets(texts)
        set_sizes = np.diff(offsets)
        is_shared = np.bincount(shingles) > 1
        rows = owners(offsets)[is_shared[shingles]]
        columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
        bitsets = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bitsets, (rows, columns // 64), 1 << (columns % 64).astype(np.uint64)
        )
        threshold = Fraction(str(self.threshold))
        batch_size = _BITSET_WORDS_PER_BATCH // bitsets.shape[1] + 1

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            intersection = np.zeros(len(left), np.int64)
            for start in range(0, len(left), batch_size):
                batch = slice(start, start + batch_size)
                intersection[batch] = np.bitwise_count(
                    bitsets[left[batch]] & bitsets[right[batch]]
                ).sum(axis=1)
            union = set_sizes[left] + set_sizes[right] - intersection
            return threshold.denominator * intersection >= threshold.numerator * union

        return meets_threshold

    def _shingle_sets(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct, collision-free shingle ids, offsets and a hash per id."""
        words = split_words(pc.ascii_lower(texts), NOT_WHITESPACE)
        lengths = np.diff(words.offsets)
        pad_width = self.shingle_words - 1
        # Pad each text so that one shorter than a shingle still yields a single shingle.
        text_starts = words.offsets[:-1] + pad_width * np.arange(len(lengths))
        padded_ids = np.full(
            len(words.ids) + pad_width * len(lengths), len(words.vocabulary), np.int32
        )
        padded_ids[concat_ranges(text_starts, lengths)] = words.ids
        counts = np.maximum(lengths - pad_width, lengths > 0)
        shingles = padded_ids[
            concat_ranges(text_starts, counts)[:, None] + np.arange(self.shingle_words)
        ]
        shingle_bytes = Texts(
            shingles.ravel().view(np.uint8),
            np.arange(len(shingles) + 1) * 4 * (pad_width + 1),
        )
        encoded = shingle_bytes.to_arrow().dictionary_encode()
        packed_keys = np.sort(
            owners(lengths_to_offsets(counts)) << 32 | np.asarray(encoded.indices)
        )
        packed_keys = packed_keys[run_starts(packed_keys)]

        word_hashes = np.append(Texts.of(words.vocabulary).hashes(), np.uint64(0))
        hashes = np.zeros(len(encoded.dictionary), np.uint64)
        for word_ids in (
            Texts.of(encoded.dictionary)
            .data.view(np.int32)
            .reshape(-1, pad_width + 1)
            .T
        ):
            hashes = splitmix64(hashes + word_hashes[word_ids])
        return (
            packed_keys & 0xFFFFFFFF,
            np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1)),
            hashes,
        )

    def _pack(self, min_hashes: np.ndarray) -> pa.Array:
        """Pack the low bits of the MinHash values into bit planes padded to whole 64-bit words."""
        padded = np.pad(min_hashes, ((0, 0), (0, -self.minima % 64)))
        planes = [
            np.packbits(padded & (1 << bit) > 0, axis=1) for bit in range(self.bits)
        ]
        packed = np.concatenate(planes, axis=1)
        offsets = np.arange(len(packed) + 1) * packed.shape[1]
        return Texts(packed.ravel(), offsets).to_arrow().cast(pa.binary())


def sketches(documents: DataFrame, minhash: BBitMinHash = BBitMinHash()) -> DataFrame:
    """Return ``doc_id``, SHA-256 ``digest``, ``n_shingles``, ``signature`` and ``band_keys``."""
    texts = select_id_and_text(documents).withColumn("digest", unhex(sha2("text", 256)))
    schema = "doc_id long, digest binary, n_shingles long, signature binary, band_keys array<long>"
    return texts.mapInArrow(minhash.sketch, schema)


def near_duplicates(
    documents: DataFrame, minhash: BBitMinHash = BBitMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is ASCII-lowercased, split on ASCII whitespace and reduced to its distinct shingles. A text
    shorter than a shingle counts as one shingle. Two documents share an edge if the Jaccard
    similarity of their shingle sets is at least the threshold. ``component_id`` is the smallest id
    in the connected component, and that document is marked ``kept``.

    Null or blank text has no shingles and no edges. A row with a null id has no edges, gets a null
    component and is kept. Rows with the same id count as one document that can match on any of its
    texts, and each produces an output row. Other columns are ignored.
    """
    doc_sketches = materialize(sketches(documents, minhash), "sketches")
    valid_sketches = doc_sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    valid_sketches = valid_sketches.withColumnRenamed("doc_id", "id")

    duplicate_digests = valid_sketches.groupBy("digest").agg(
        F.min("id").alias("other"), count("*").alias("n")
    )
    duplicate_digests = materialize(
        duplicate_digests.filter("n > 1").drop("n"), "repeated-texts"
    )
    salted_key = SaltedKey.measure(valid_sketches, "digest")
    exact_duplicate_edges = salted_key.join(valid_sketches, duplicate_digests).select(
        "id", "other"
    )
    distinct_sketches = salted_key.join(
        valid_sketches, duplicate_digests, "left"
    ).filter("other IS NULL OR other = id")
    distinct_sketches = distinct_sketches.dropDuplicates(["id", "digest"]).drop(
        "digest", "other"
    )
    distinct_sketches = materialize(distinct_sketches, "distinct-sketches")

    verified_edges = _verify_candidate_pairs(
        documents, _build_candidate_groups(distinct_sketches, minhash), minhash
    )
    components = connected_components(verified_edges.unionByName(exact_duplicate_edges))
    component_id = coalesce("component_id", "doc_id")
    return doc_sketches.join(components, col("doc_id") == col("id"), "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: BBitMinHash = BBitMinHash()
) -> DataFrame:
    """Drop near-duplicate documents and deduplicate on id and text, preserving all columns.

    Only rows with a duplicate or null id are grouped by text, rather than the whole corpus.
    """
    id_counts = near_duplicates(documents, minhash).groupBy("doc_id", "kept").count()
    flagged_ids = materialize(
        id_counts.filter("NOT kept OR count > 1 OR doc_id IS NULL"), "unusual-ids"
    )
    docs_with_id = documents.filter("doc_id IS NOT NULL")
    ids_to_dedupe = flagged_ids.filter("kept")
    deduplicated = docs_with_id.join(
        flagged_ids.select("doc_id"), "doc_id", "left_anti"
    )
    if not ids_to_dedupe.isEmpty():
        docs_to_dedupe = docs_with_id.join(
            ids_to_dedupe.select("doc_id"), "doc_id", "left_semi"
        )
        docs_to_dedupe = docs_to_dedupe.unionByName(documents.filter("doc_id IS NULL"))
        deduplicated = deduplicated.unionByName(
            docs_to_dedupe.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.to(documents.schema)


def _build_candidate_groups(doc_sketches: DataFrame, minhash: BBitMinHash) -> DataFrame:
    """Return ``group``, ``id`` and ``n_shingles`` for documents connected by plausible pairs."""
    buckets = doc_sketches.select(
        explode("band_keys").alias("group"), "id", lit(1).alias("weight")
    )
    signatures = doc_sketches.select("id", col("signature").alias("payload"))
    edges = find_spanning_edges(
        buckets, signatures, minhash.plausible_pairs, minhash.block_signatures
    )
    groups = connected_components(edges).withColumnRenamed("component_id", "group")
    return materialize(
        groups.join(doc_sketches.select("id", "n_shingles"), "id"), "neighbourhoods"
    )


def _verify_candidate_pairs(
    documents: DataFrame, groups: DataFrame, minhash: BBitMinHash
) -> DataFrame:
    texts = select_id_and_text(documents).toDF("id", "payload")
    texts = texts.join(broadcast_if_small(groups.select("id")), "id", "left_semi")
    texts = materialize(texts.distinct(), "candidate-texts")
    # Add a fixed weight per text so a block of short texts has no more rows than a signature block.
    weight = col("n_shingles") + minhash.block_shingles // minhash.block_signatures
    members = groups.select("group", "id", weight.alias("weight"))
    return find_spanning_edges(
        members, texts, minhash.confirmed_pairs, minhash.block_shingles
    )
