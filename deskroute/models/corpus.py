"""A hashed training corpus, divided into parts so that multiple models can share each scan.

Parts represent cross-validation folds, release cut-offs or calendar quarters. A :class:`Split`
selects the parts that one model is trained on, and a learner fits all its splits together.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from deskroute.functions.arrays import (
    constant_array,
    first_position,
    sparse_indices,
    sparse_values,
)
from deskroute.operators.features import (
    TICKET_BUCKET,
    Hashing,
    roll_up_counts,
    count_terms,
    count_terms_per_hashing,
)
from deskroute.runtime import limits
from deskroute.runtime.sizing import collect_if_small
from deskroute.runtime.workspace import materialize

# Each training task emits a model-sized partial aggregate, so prefer fewer, larger tasks, but cap
# their size to keep retries cheap.
_TASKS_PER_CORE = 4
_LEAST_TICKETS_PER_TASK = 5_000
_MOST_TICKETS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Split:
    """The corpus parts used to train one model. ``parts=None`` selects all of them.

    Score ties go to the assignee with more tickets. Tickets are counted within the split, or across
    the whole corpus if ``ties_by_corpus`` is set, so that all folds share one label order.
    """

    parts: frozenset[int] | None = None
    ties_by_corpus: bool = False

    def holds(self, part: Column) -> Column:
        return lit(True) if self.parts is None else part.isin(sorted(self.parts))

    def select(self, counts: pd.DataFrame) -> pd.DataFrame:
        return counts if self.parts is None else counts[counts["part"].isin(self.parts)]


EVERYTHING = Split()


class TermCounts:
    """Term counts for a corpus, grouped by ``part``, ``assignee`` and ``bucket``.

    Their size depends on the number of assignees and the hash width rather than the ticket count,
    so they normally fit on the driver as ``cells``. Otherwise ``cells`` is None and they stay
    distributed. Each split then collects only what its model stores anyway: one value per assignee
    and one per bucket.
    """

    def __init__(self, counts: DataFrame, hashing: Hashing):
        self.hashing = hashing
        self.spark = counts.sparkSession
        self._counts = counts
        self._fetched = collect_if_small(counts, limits.MAX_COUNT_CELLS)
        self.cells = None if self._fetched is None else self._fetched.to_pandas()
        self._margins_by_parts: dict[frozenset[int] | None, pd.DataFrame] = {}
        if self.cells is not None:
            is_class_size = self.cells["bucket"] == TICKET_BUCKET
            self._sizes, self._frequencies = (
                self.cells[is_class_size],
                self.cells[~is_class_size],
            )

    @cached_property
    def table(self) -> DataFrame:
        """The counts as a DataFrame that can be reused without rescanning the corpus."""
        if self._fetched is None:
            return materialize(self._counts, "term-counts")
        return self.spark.createDataFrame(self._fetched)

    def _margins(self, split: Split, of_tickets: bool) -> pd.DataFrame:
        """Return tickets per assignee if ``of_tickets``, else document frequencies per bucket."""
        if self.cells is not None:
            return split.select(self._sizes if of_tickets else self._frequencies)
        if (marginals := self._margins_by_parts.get(split.parts)) is None:
            assignee_or_null = when(col("bucket") == TICKET_BUCKET, col("assignee"))
            split_df = self.table.where(split.holds(col("part")))
            totals_df = roll_up_counts(
                split_df.withColumn("assignee", assignee_or_null), "assignee"
            )
            marginals = totals_df.toArrow().to_pandas()
            self._margins_by_parts[split.parts] = marginals
        return marginals[(marginals["bucket"] == TICKET_BUCKET) == of_tickets]

    @cached_property
    def _filled_parts(self) -> set[int]:
        pdf = (
            self.table.select("part").distinct().toPandas()
            if self.cells is None
            else self.cells
        )
        return set(pdf["part"].unique().tolist())

    def parts(self, split: Split = EVERYTHING) -> list[int]:
        """Return the split's non-empty parts in sorted order."""
        non_empty = self._filled_parts
        return sorted(non_empty if split.parts is None else non_empty & split.parts)

    def class_sizes(self, split: Split = EVERYTHING) -> dict[str, int]:
        """Return the split's ticket count per assignee, in label order."""
        sizes = self._tickets(split)
        ranking = self._tickets(EVERYTHING) if split.ties_by_corpus else sizes
        return {
            name: sizes[name] for name in sorted(sizes, key=lambda n: (-ranking[n], n))
        }

    def doc_freq(self, split: Split = EVERYTHING) -> np.ndarray:
        """Return the document frequency of each bucket within the split."""
        freqs = self._margins(split, of_tickets=False)
        return np.bincount(
            freqs["bucket"], freqs["doc_freq"], self.hashing.width
        ).astype(np.int64)

    def idf(self, split: Split = EVERYTHING) -> np.ndarray:
        """Return the smoothed IDF of each bucket: ``ln((tickets + 1) / (doc_freq + 1))``."""
        return np.log((self._tickets(split).total() + 1) / (self.doc_freq(split) + 1))

    def _tickets(self, split: Split) -> Counter[str]:
        marginals = self._margins(split, of_tickets=True)
        ticket_counts = Counter()
        for assignee, count in zip(
            marginals["assignee"], marginals["doc_freq"], strict=True
        ):
            ticket_counts[assignee] += count
        return ticket_counts


class Corpus:
    """Training rows with ``assignee``, an integer ``part``, and ``tokens`` or hashed counts.

    Learners that use bootstrap sampling also need a ``row_key`` to seed it.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self.spark = rows.sparkSession
        self._counts: dict[Hashing, TermCounts] = {}

    @classmethod
    def hashed(
        cls,
        tokenized_df: DataFrame,
        hashings: Iterable[Hashing] = (Hashing(),),
        part: Column | None = None,
        keep: Iterable[str] = (),
    ) -> "Corpus":
        """Hash tokenized rows and drop their text. Without ``part``, all rows form one part."""
        unique_hashings = dict.fromkeys(hashings)
        for hashing in unique_hashings:
            tokenized_df = hashing.apply(tokenized_df)
        return cls(
            tokenized_df.select(
                *keep,
                "assignee",
                (lit(0) if part is None else part).cast("int").alias("part"),
                row_key(tokenized_df).alias("row_key"),
                *(hashing.column for hashing in unique_hashings),
            )
        )

    def counts(self, hashing: Hashing) -> TermCounts:
        """Return the term counts for a hashing, scanning the corpus only on first use."""
        self.count_together([hashing])
        return self._counts[hashing]

    def count_together(self, hashings: Iterable[Hashing]) -> None:
        """Compute and cache term counts for all given hashings in one pass over the corpus."""
        uncached = [
            hashing
            for hashing in dict.fromkeys(hashings)
            if hashing not in self._counts
        ]
        if not uncached:
            return
        if len(uncached) == 1:
            tables = [count_terms(self.rows, uncached[0], "part", "assignee")]
        else:
            counts_df = materialize(
                count_terms_per_hashing(self.rows, uncached, "part", "assignee"),
                "counts",
            )
            tables = [
                counts_df.where(col("hashing") == i).drop("hashing")
                for i in range(len(uncached))
            ]
        for hashing, table in zip(uncached, tables, strict=True):
            self._counts[hashing] = TermCounts(table, hashing)

    def numbered(self, hashing: Hashing) -> DataFrame:
        """Encode rows as numeric ``label``, ``part``, ``row_key``, ``buckets`` and ``counts``.

        Labels are indexed over the whole corpus. If a new assignee has appeared in the source since
        the counts were computed, the job fails rather than training on inconsistent data.
        """
        class_sizes = self.counts(hashing).class_sizes()
        num_tickets = sum(class_sizes.values())
        cores = self.spark.sparkContext.defaultParallelism
        num_tasks = min(
            _TASKS_PER_CORE * cores, num_tickets // _LEAST_TICKETS_PER_TASK + 1
        )
        label = first_position(
            constant_array(list(class_sizes), "string"), col("assignee")
        )
        error = raise_error(
            "the labelled table changed during training; train from a snapshot"
        )
        encoded_df = self.rows.select(
            when(label >= 0, label).otherwise(error).alias("label"),
            "part",
            "row_key",
            sparse_indices(hashing.column).alias("buckets"),
            sparse_values(hashing.column).alias("counts"),
        )
        return encoded_df.coalesce(
            max(num_tasks, num_tickets // _MOST_TICKETS_PER_TASK + 1)
        )

    def written(self) -> "Corpus":
        """Materialize the corpus to shared storage, for results that outlive the call."""
        return Corpus(materialize(self.rows, "corpus"))

    @contextmanager
    def cached(self) -> Iterator["Corpus"]:
        """Persist the hashed rows for multi-pass use and unpersist them on exit."""
        self.rows.persist()
        try:
            yield self
        finally:
            self.rows.unpersist()


def row_key(rows: DataFrame) -> Column:
    """Return a pseudo-random row hash that is stable across task retries.

    Hashes ``id``, falling back to the row's content if ``id`` is missing or null.
    """
    content_hash = xxhash64("description", "assignee")
    if "id" not in (name.lower() for name in rows.columns):
        return content_hash
    return when(col("id").isNotNull(), xxhash64("id")).otherwise(content_hash)
