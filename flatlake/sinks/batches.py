"""Batch writers for the raw and curated zones. Writing a batch overwrites any existing batch with the same name.

Each batch is a directory at the batch path. Jobs that write thousands of batches at once write a *batch set*: a
single Spark job stages all of them, and they are then moved to their final paths in parallel. Executor tasks do the
moves in a mounted lake; driver threads do them in a store that is only accessible through Hadoop.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from flatlake.sinks import mounted
from flatlake.sinks.staging import Staging
from flatlake.storage import mounted_folder

ROWS_PER_DOCUMENT = 2_000

# Publishing is I/O-bound, not CPU-bound.
PUBLISHING_THREADS = 32
PUBLISH_CHUNK_SIZE = 10_000


def write_raw_batch(
    df: DataFrame, path: str, rows_per_document: int = ROWS_PER_DOCUMENT
) -> None:
    """Write rows unchanged as split JSON, preserving their order and avoiding a shuffle.

    Numbers are unquoted and strings are quoted. JSON does not support NaN or infinity, so those are quoted too.
    """
    # Spark arrays cannot mix types, so encode each row as a JSON object with empty keys.
    cells = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    encoded_df = df.toDF(*[""] * len(df.columns)).select(cells.alias("cells"))
    pack = partial(
        _pack_documents, columns=df.columns, rows_per_document=rows_per_document
    )
    encoded_df.mapInArrow(pack, "body string").write.mode("overwrite").text(path)


def _pack_documents(
    batches: Iterator[pa.RecordBatch], columns: list[str], rows_per_document: int
) -> Iterator[pa.RecordBatch]:
    """Pack consecutive encoded rows into split JSON documents. Grouping them in Spark would require a full shuffle."""
    prefix = f'{{"columns":{json.dumps(columns, separators=(",", ":"))},"data":[['
    for batch in batches:
        # Quotes inside string values are escaped, so this pattern only matches the empty keys.
        objects = pc.replace_substring(batch.column(0).cast(pa.string()), '"":', "")
        offsets = [*range(0, batch.num_rows, rows_per_document), batch.num_rows]
        data = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pc.utf8_slice_codeunits(objects, 1, -1)),
            "],[",
        )
        yield pa.record_batch(
            {"body": pc.binary_join_element_wise(prefix, data, "]]}", "")}
        )


def write_raw_records(records: DataFrame, column: str, path: str) -> None:
    """Write a map column (field name to variant) as split JSON, preserving each value's original JSON type.

    Record order is preserved, and a new document starts whenever the set of fields changes.
    """
    field_names = F.sort_array(
        F.map_keys(
            F.coalesce(column, F.create_map().cast(records.schema[column].dataType))
        )
    )
    cells = F.transform(field_names, lambda name: F.try_element_at(column, name))
    encoded_df = records.select(
        F.to_json(field_names).alias("names"), F.to_json(cells).alias("cells")
    )
    encoded_df.mapInArrow(_pack_records, "body string").write.mode("overwrite").text(
        path
    )


def _pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (record for batch in batches for record in batch.to_pylist())
    for field_names, group in groupby(records, lambda record: record["names"]):
        while data := ",".join(
            record["cells"] for record in islice(group, ROWS_PER_DOCUMENT)
        ):
            yield pa.record_batch(
                {"body": [f'{{"columns":{field_names},"data":[{data}]}}']}
            )


def write_curated_batch(df: DataFrame, path: str) -> None:
    """Write a curated batch as Parquet."""
    df.write.mode("overwrite").parquet(path)


def repartition_by_batch(
    df: DataFrame, path_column: str, *range_columns: str
) -> DataFrame:
    """Range-partition rows by batch to reduce the number of files per batch. Large batches still span partitions.

    The cost of writing a batch set depends on file count rather than data size, so the partition count is fixed:
    adaptive query execution would coalesce thousands of small batches into a single task.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(num_partitions, path_column, *range_columns)


def write_raw_batches(documents: DataFrame, names: DataFrame, lake: str) -> None:
    """Write each document's ``body`` as one line of the batch at its ``path``.

    ``names`` is a single-column DataFrame of those paths, which avoids evaluating ``documents`` twice.
    """
    if mounted_folder(documents.sparkSession, lake):
        mounted.write_batches(
            documents.select("path", "body"),
            "path",
            names,
            lake,
            mounted.write_lines,
            ".txt",
        )
        return
    with Staging(documents.sparkSession, lake) as staging:
        _create_staging_writer(documents.select("path", "body"), "path").text(
            f"{staging.path}/set"
        )
        _publish_all(names, staging.publish)


def write_curated_batches(df: DataFrame, names: DataFrame, lake: str) -> None:
    """Write each row to the Parquet batch at its ``curated_path``.

    Overwrites every batch in the single-column DataFrame ``names``. A batch with no rows gets an empty Parquet file.
    """
    if mounted_folder(df.sparkSession, lake):
        write = partial(
            mounted.write_parquet,
            schema=to_arrow_schema(df.drop("curated_path").schema.toNullable()),
        )
        mounted.write_batches(df, "curated_path", names, lake, write, ".snappy.parquet")
        return
    with Staging(df.sparkSession, lake) as staging:
        _create_staging_writer(df, "curated_path").parquet(f"{staging.path}/set")
        write_curated_batch(df.drop("curated_path").limit(0), f"{staging.path}/empty")

        def publish(staged_name: str, batch_path: str) -> None:
            if not staging.holds(staged_name):
                staging.copy("empty", staged_name)
            staging.publish(staged_name, batch_path)

        _publish_all(names, publish)


def _create_staging_writer(df: DataFrame, path_column: str) -> DataFrameWriter:
    """Return a writer that creates one partition directory per batch. Large batches are written by multiple tasks."""
    return (
        df.withColumn("batch_key", _batch_key(path_column))
        .drop(path_column)
        .write.partitionBy("batch_key")
    )


def _batch_key(path_column: str) -> Column:
    return F.sha2(path_column, 256)


def _publish_all(names: DataFrame, publish: Callable[[str, str], None]) -> None:
    batches = (
        names.toDF("path")
        .distinct()
        .select(_batch_key("path").alias("key"), "path")
        .toLocalIterator()
    )
    with ThreadPoolExecutor(PUBLISHING_THREADS) as pool:
        while chunk := list(islice(batches, PUBLISH_CHUNK_SIZE)):
            list(
                pool.map(
                    lambda batch: publish(f"set/batch_key={batch.key}", batch.path),
                    chunk,
                )
            )
