"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

``tokenize_and_split`` tokenizes the documents, ``pack_pieces`` assigns each piece a sequence and an offset, and
``assemble_sequences`` concatenates the pieces of each sequence. Token ids are stored in binary columns as
little-endian unsigned 32-bit integers: ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dinertrail.llm.batches import (
    split_by_text_size,
    lengths_to_offsets,
    concat_ranges,
    chunk_by_size,
)
from dinertrail.llm.packing_plan import (
    SlotRange,
    plan_layouts,
    sequence_count,
    allocate_slots,
)
from dinertrail.llm.tokenizing import BATCH_BYTES, BatchEncoder, broadcast_tokenizer
from dinertrail.operators.reshape import constant_table
from dinertrail.storage.scratch import materialize

SEQUENCE_CAPACITY = 1024
END_OF_DOCUMENT_ID = 2

# Together with the capacity, this limits the size of the broadcast table of ranking buckets.
MAX_BUCKETS = 1 << 18

_BUCKETS_PER_PARTITION = 8
_TOKENS_PER_BATCH = 1 << 19
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    eod_id: int = END_OF_DOCUMENT_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each row's ``text``, append ``eod_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Null or empty text yields one piece containing only
    ``eod_id``. Duplicate rows and rows with a null id are processed like any other document.

    Returns:
        ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length`` and ``ids``.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(tokenizer_broadcast.value)
        for batch in split_by_text_size(batches, BATCH_BYTES):
            encoded = encoder.encode(batch["text"])
            lengths = encoded.lengths()
            for start, end in chunk_by_size(lengths, _TOKENS_PER_BATCH):
                ids = np.insert(
                    encoded.gather(start, end), np.cumsum(lengths[start:end]), eod_id
                )
                yield _build_piece_batch(
                    batch["doc_id"][start:end], ids, lengths[start:end] + 1, capacity
                )

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_partition, _PIECES_SCHEMA
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), counts)
    piece_idx = concat_ranges(np.zeros_like(counts), counts)
    ends = doc_lengths[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    byte_offsets = (lengths_to_offsets(lengths) * ids.itemsize).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(piece_idx),
                [None, *map(pa.py_buffer, (byte_offsets, ids))],
            ),
        }
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, num_groups: int = 128
) -> DataFrame:
    """Bin-pack the pieces, assigning each a ``sequence_id`` and an ``offset`` with no gaps between pieces.

    Packing is global, but only the length histogram is collected to the driver for planning. Each piece is then
    assigned to a sequence by its rank among pieces of the same length. Full-length pieces are never shuffled.

    Pieces of equal length, including duplicate rows, are placed in stored order. Other columns pass through, and
    existing ``sequence_id`` or ``offset`` columns are replaced. Empty input returns no rows.

    Args:
        pieces: Rows with a ``length`` from 1 to ``capacity``. Any other length raises ``ValueError``.
        num_groups: The number of sizes that large pieces are rounded up to. Rounding wastes at most one sequence per
            ``num_groups`` large pieces.
    """
    spark = pieces.sparkSession
    length = col("length")
    input_df = pieces.drop("sequence_id", "offset")
    # Read the length from outside the struct so that downstream filters on it are pushed down to the scan.
    columns = [
        length if name == "length" else col("row")[name].alias(name)
        for name in input_df.columns
    ]
    indexed = materialize(
        input_df.select(
            struct("*").alias("row"), length, monotonically_increasing_id().alias("no")
        )
    )
    length_or_zero = when(length.between(1, capacity), length).otherwise(0)
    counts = dict(indexed.groupBy(length_or_zero).count().collect())
    if 0 in counts:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")
    counts.pop(capacity, None)

    layouts = plan_layouts(counts, capacity, num_groups)
    slots = constant_table(
        spark,
        allocate_slots(layouts),
        ", ".join(f"{name} bigint" for name in SlotRange._fields),
    )
    slot_idx = col("rank") - col("first_rank")
    partial_pieces = (
        _rank_within_length(indexed.filter(length < capacity), counts, capacity)
        .join(broadcast(slots), "length")
        .filter((slot_idx >= 0) & (col("rank") < col("end_rank")))
        .select(
            *columns,
            (
                col("first_sequence") + call_function("div", slot_idx, col("repeats"))
            ).alias("sequence_id"),
            (col("first_offset") + slot_idx % col("repeats") * length).alias("offset"),
        )
    )
    full_sequence_id = col("no") + sequence_count(layouts)
    return partial_pieces.union(
        indexed.filter(length == capacity).select(*columns, full_sequence_id, lit(0))
    )


def _rank_within_length(
    pieces: DataFrame, counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting frequent lengths into buckets to avoid skew."""
    num_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_size = (
        sum(counts.values())
        // min(num_partitions * _BUCKETS_PER_PARTITION, MAX_BUCKETS)
        + 1
    )
    buckets_per_length = [
        counts.get(length, 0) // bucket_size + 1 for length in range(capacity)
    ]
    num_buckets = get(
        from_json(lit(str(buckets_per_length)), "array<int>"), col("length").cast("int")
    )
    salted = pieces.withColumn("bucket", pmod(xxhash64("no"), num_buckets))

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    offsets = (
        salted.groupBy("length", "bucket")
        .count()
        .withColumn("before", running_total - col("count"))
    )
    local_rank = row_number().over(Window.partitionBy("length", "bucket").orderBy("no"))
    return salted.join(broadcast(offsets), ["length", "bucket"]).withColumn(
        "rank", col("before") + local_rank - 1
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, ``ids``, ``doc_ids`` and ``offsets``."""
    piece = struct("offset", "doc_id", "ids")
    is_full = col("length") == capacity
    grouped = (
        packed.filter(~is_full)
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(piece)).alias("pieces"),
        )
    )
    return grouped.union(
        packed.filter(is_full).select("sequence_id", "length", array(piece))
    ).select(
        "sequence_id",
        "n_tokens",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
