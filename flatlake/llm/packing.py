"""Pack documents into fixed-length training sequences by solving a cutting-stock problem.

A document is split only if it is longer than a sequence. A linear program uses the histogram of chunk lengths to
choose patterns (combinations of lengths that fill a sequence). Chunks are then ranked within each length and
assigned to the patterns' slots. Only the histogram is collected to the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlake.frames import create_small_df, ensure_min_partitions
from flatlake.llm.arrays import iter_text_slices, get_text_bytes
from flatlake.llm.cutting_stock import Pattern, solve_cutting_stock
from flatlake.llm.documents import select_doc_texts
from flatlake.llm.tokens import ID_TYPE, Vocabulary
from flatlake.llm.workspace import materialize
from flatlake.operators.ordering import with_position

SEQUENCE_TOKENS = 2048

# Lengths are rounded up to a multiple of this for planning. This limits the linear program to 256 rows at an
# average cost of 3.5 padding tokens per chunk.
LENGTH_STEP = 8


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it into chunks of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids``. A null or empty text produces one chunk containing only ``end_id``. Rows with a null id are dropped,
    duplicate rows are kept, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    encode = vocabulary.shared_encoder(docs.sparkSession, end_id)
    id_bytes = ID_TYPE.itemsize

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "doc_id": doc_id,
                        "start": start,
                        "length": min(capacity, len(ids) // id_bytes - start),
                        "doc_tokens": len(ids) // id_bytes,
                        "ids": ids[start * id_bytes : (start + capacity) * id_bytes],
                    }
                    for doc_id, ids in zip(
                        batch["doc_id"].to_pylist(),
                        encode(get_text_bytes(batch)),
                        strict=True,
                    )
                    for start in range(0, len(ids) // id_bytes, capacity)
                ]
            )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return ensure_min_partitions(select_doc_texts(docs)).mapInArrow(
        chunk_batches, schema
    )


def pack_pieces(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, step: int = LENGTH_STEP
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and without gaps.

    ``chunks`` must have ``doc_id``, ``start`` and a ``length`` between 1 and ``capacity``; any other length raises
    ``ValueError``. Chunks with the same rounded length are assigned in ``doc_id``, ``start`` order, and each duplicate
    gets its own slot. Existing ``sequence_id`` and ``offset`` columns are overwritten; all others are preserved.
    Empty input returns an empty DataFrame.
    """
    if capacity % step:
        raise ValueError("The capacity must be a multiple of the step.")
    indexed_df = chunks.select(
        F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("number")
    )
    materialized_df = materialize(indexed_df, "pieces")
    lengths_df = materialized_df.select(
        "number", "piece.doc_id", "piece.start", "piece.length"
    )
    sized_df = lengths_df.withColumn(
        "size",
        F.when(F.col("length").between(1, capacity), F.ceil(F.col("length") / step)),
    )
    histogram = dict(sized_df.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )
    slots_df = create_small_df(
        chunks.sparkSession,
        _iter_slots(solve_cutting_stock(histogram, capacity // step)),
        "size bigint, first_rank bigint, last_rank bigint, per_sequence bigint, first_sequence bigint",
    )
    sequence_id = F.col("first_sequence") + F.expr(
        "(rank - first_rank) div per_sequence"
    )
    cumulative_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("size"), "rank"
    )
    assignments_df = materialize(
        with_position(
            sized_df, "rank", ["size"], ["doc_id", "start", "length", "number"]
        )
        # Safe to broadcast: the number of patterns is bounded by the number of sizes, and therefore by the capacity.
        .join(F.broadcast(slots_df), "size")
        .filter(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .withColumn("sequence_id", sequence_id)
        .select(
            "number",
            "sequence_id",
            (F.sum("length").over(cumulative_window) - F.col("length")).alias("offset"),
        ),
        "places",
    )
    chunk = (
        F.col("piece")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        materialized_df.join(assignments_df.hint("shuffle_hash"), "number")
        .select(chunk.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence: ``ids`` padded to ``capacity``, plus its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padding = F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.rpad(ids, F.lit(capacity * ID_TYPE.itemsize), padding).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _iter_slots(plan: Counter[Pattern]) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield ``(size, first_rank, last_rank, per_sequence, first_sequence)`` for each size in each pattern."""
    assigned: Counter[int] = Counter()
    first_sequence = 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        for size, per_sequence in Counter(pattern).items():
            yield size, assigned[size] + 1, assigned[
                size
            ] + n_sequences * per_sequence, per_sequence, first_sequence
            assigned[size] += n_sequences * per_sequence
        first_sequence += n_sequences
