"""Pack training sequences with harmonic bin packing (Lee and Lee, 1985).

A piece with ``capacity / (k + 1) < length <= capacity / k`` belongs to size class ``k``, and any
``k`` pieces of that class fill a sequence. A piece's sequence is therefore determined by its index
within its class, so tasks need no coordination.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    floor,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    repeat,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from deskroute.llm.frames import constant_array
from deskroute.llm.tokenizing import ID_BYTES
from deskroute.runtime.sizing import broadcast_if_small, create_local_df
from deskroute.runtime.workspace import materialize


def split_into_pieces(
    tokens: DataFrame, capacity: int, max_padding: float = 0.05
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` for each document piece.

    ``tokens`` is the output of ``tokenize``. Each document is split into full-capacity pieces and a
    remainder. If the remainder would leave more than ``max_padding`` of its sequence slot empty, it
    is split again so its first part exactly fills a slot of the next size class. With
    ``max_padding=0.5``, remainders are never split.
    """
    ends_by_remainder = [
        _piece_ends(length, capacity, max_padding) for length in range(capacity)
    ]
    num_tokens = (F.length("ids") / ID_BYTES).cast("long")
    remainder = (num_tokens % capacity).cast("int")
    remainder_ends = get(constant_array(ends_by_remainder, "array<long>"), remainder)
    bounds = concat(
        sequence(lit(0), num_tokens - remainder, lit(capacity)),
        transform(remainder_ends, lambda end: num_tokens - remainder + end),
    )
    with_bounds = tokens.select(
        "doc_id", "ids", num_tokens.alias("doc_tokens"), bounds.alias("bounds")
    )
    num_pieces = size("bounds") - 1
    starts = F.slice("bounds", 1, num_pieces)
    ends = F.slice("bounds", 2, num_pieces)
    pieces = with_bounds.select(
        "*", inline(arrays_zip(starts.alias("start"), ends.alias("end")))
    )
    length = col("end") - col("start")
    token_ids = substring("ids", col("start") * ID_BYTES + 1, length * ID_BYTES)
    return pieces.select(
        "doc_id", "start", length.alias("length"), "doc_tokens", token_ids.alias("ids")
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, lanes: int = 512
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Requires ``doc_id``, ``start`` and a ``length`` between 1 and ``capacity``. Other columns are
    passed through, so drop the token ids unless they are needed. Duplicate rows and null ids are
    packed normally, and the result is independent of the input partitioning.

    Each size class is hashed into ``lanes`` buckets for indexing, so a skewed class is still
    distributed across the cluster. Each class leaves at most one partial sequence. These (about
    ``2 * sqrt(capacity)`` in total) are merged using first-fit so small corpora also pack well.
    """
    columns = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    classified = pieces.select(
        struct(*columns).alias("piece"),
        floor(capacity / col("length")).alias("class"),
        pmod(xxhash64("doc_id", "start"), lit(lanes)).alias("lane"),
    )
    classified = materialize(classified, "pieces")

    class_window = Window.partitionBy("class").orderBy("lane")
    lane_offsets = classified.groupBy("class", "lane").count()
    lane_offsets = lane_offsets.select(
        "class",
        "lane",
        (F.sum("count").over(class_window) - col("count")).alias("first"),
        F.sum("count").over(Window.partitionBy("class")).alias("class_size"),
    )
    lane_window = Window.partitionBy("class", "lane").orderBy("piece")
    index_in_class = col("first") + row_number().over(lane_window) - 1
    indexed = classified.join(broadcast_if_small(lane_offsets), ["class", "lane"])
    indexed = indexed.select(
        "piece", "class", "class_size", index_in_class.alias("number")
    )
    indexed = materialize(indexed, "numbered-pieces")

    in_full_sequence = col("number") < col("class_size") - col("class_size") % col(
        "class"
    )
    leftover_tokens = F.sum(when(in_full_sequence, 0).otherwise(col("piece.length")))
    class_stats = indexed.groupBy("class", "class_size").agg(leftover_tokens).collect()
    layout = StructType.fromDDL("class long, first_sequence long, shared_sequence long")
    layout = create_local_df(
        pieces.sparkSession, _assign_sequence_ids(class_stats, capacity), layout
    )

    full_sequence_id = col("first_sequence") + expr("number DIV class")
    sequence_id = when(in_full_sequence, full_sequence_id).otherwise(
        col("shared_sequence")
    )
    assigned = indexed.join(broadcast(layout), "class").withColumn(
        "sequence_id", sequence_id
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy("class", "number")
    offset = F.sum("piece.length").over(sequence_window) - col("piece.length")
    return assigned.select("piece.*", "sequence_id", offset.alias("offset"))


def pack_sequences(pieces: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, ordered ``pieces`` and token ``ids`` for each sequence.

    ``pieces`` is the output of ``split_into_pieces``. Each sequence is padded to ``capacity``
    unless its length is a power of two. Token ids are excluded from sequence assignment and joined
    back at the end.
    """
    keyed_pieces = materialize(
        pieces.withColumn("piece_id", monotonically_increasing_id()), "ids"
    )
    assigned = assign_pieces_to_sequences(
        keyed_pieces.select("doc_id", "start", "length", "piece_id"), capacity
    )
    piece_struct = struct("offset", "doc_id", "start", "length", "ids")
    sequences = (
        assigned.join(keyed_pieces.select("piece_id", "ids"), "piece_id")
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(piece_struct)).alias("pieces"),
        )
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    padding = repeat(
        lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length.cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        concat(token_ids, unhex(padding)).alias("ids"),
    )


def _piece_ends(length: int, capacity: int, max_padding: float) -> list[int]:
    """Return the end offset of each piece when splitting a remainder of the given length."""
    ends = [0]
    while remaining := length - ends[-1]:
        size_class = capacity // remaining
        within_padding_limit = remaining >= (1 - max_padding) * (capacity // size_class)
        ends.append(
            ends[-1]
            + (remaining if within_padding_limit else capacity // (size_class + 1))
        )
    return ends[1:]


def _assign_sequence_ids(
    class_stats: list[tuple[int, int, int]], capacity: int
) -> list[tuple]:
    """Return (size class, first sequence id, sequence id for leftover tokens) for each class."""
    first_ids, num_full_sequences = {}, 0
    for size_class, num_pieces, _ in sorted(class_stats):
        first_ids[size_class] = num_full_sequences
        num_full_sequences += num_pieces // size_class
    shared_ids, free_space = {}, []
    for leftover_tokens, size_class in sorted(
        ((t, k) for k, _, t in class_stats if t), reverse=True
    ):
        bin_index = next(
            (
                bin_index
                for bin_index, free in enumerate(free_space)
                if free >= leftover_tokens
            ),
            len(free_space),
        )
        if bin_index == len(free_space):
            free_space.append(capacity)
        free_space[bin_index] -= leftover_tokens
        shared_ids[size_class] = num_full_sequences + bin_index
    return [(k, first_id, shared_ids.get(k)) for k, first_id in first_ids.items()]
