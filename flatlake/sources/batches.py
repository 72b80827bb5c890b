"""Landed batches. A raw batch is split JSON, ``{"columns": [names], "data": [[cells], ...]}``.

A document cannot be read in parts, so a large batch is a folder of many bounded documents, one per line.
Cells are read as text and named by their position in ``columns``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatlake.frames import create_small_df, with_expensive_column, cast_columns
from flatlake.functions.documents import parse_json_object
from flatlake.functions.paths import (
    batch_path_from_uri,
    batch_path_from_object,
    dataset_from_path,
)
from flatlake.functions.periods import to_utc
from flatlake.schemas import DOCUMENT_SCHEMA
from flatlake.sources import mounted
from flatlake.storage import (
    has_glob_match,
    escape_glob,
    exists,
    mounted_folder,
    qualify_path,
)


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each ``body`` into ``columns`` and ``data``, and add a ``readable`` flag for valid split JSON."""

    def parse(row_type: str) -> Column:
        return parse_json_object(
            F.col("body"), f"columns array<string>, data array<{row_type}>"
        )

    # Well-formed documents are parsed in a single pass. Fall back to row-by-row parsing only if that fails,
    # for example when a row is not an array.
    as_text = parse("string")
    fallback = as_text.withField(
        "data", F.transform(as_text.data, lambda row: F.from_json(row, "array<string>"))
    )
    return (
        with_expensive_column(
            documents, "_document", F.coalesce(parse("array<string>"), fallback)
        )
        .select(*documents.columns, "_document.columns", "_document.data")
        .withColumn(
            "readable", F.col("columns").isNotNull() & F.col("data").isNotNull()
        )
    )


def _has_expected_width(cells: Column, width: Column) -> Column:
    return F.array_size(cells).eqNullSafe(width)


def explode_document_rows(
    parsed_df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode readable documents into rows with the ``keep`` columns followed by ``fields`` as strings.

    Rows whose length differs from ``columns`` are dropped. Missing fields are null, and extra columns are ignored.
    """
    positions = F.transform(
        F.lit(list(fields)),
        lambda name: F.array_position("columns", name).cast("int") - 1,
    )
    return (
        parsed_df.where("readable")
        .select(
            *keep, "data", positions.alias("_places"), F.size("columns").alias("_width")
        )
        .withColumn("_cells", F.explode("data"))
        .where(_has_expected_width(F.col("_cells"), F.col("_width")))
        .selectExpr(
            *keep,
            *(
                f"get(_cells, _places[{index}]) AS `{name}`"
                for index, name in enumerate(fields)
            ),
        )
    )


def count_document_rows() -> Column:
    """Count the rows that ``explode_document_rows`` returns for a parsed, readable document."""
    return F.size(
        F.filter("data", lambda cells: _has_expected_width(cells, F.size("columns")))
    )


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the ``path``, ``reason`` and ``content`` of each document or row that ``explode_document_rows`` drops."""
    malformed_rows = F.transform(
        F.filter("data", lambda cells: ~_has_expected_width(cells, F.size("columns"))),
        lambda row: F.to_json(row),
    )
    return parsed_df.select(
        "path",
        F.when(F.col("readable"), "wrong_row_length")
        .otherwise("unreadable_document")
        .alias("reason"),
        F.explode(
            F.when(F.col("readable"), malformed_rows).otherwise(F.array("body"))
        ).alias("content"),
    )


def scan_split_json(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    whole_lake: bool = False,
    whole_files: bool = False,
) -> DataFrame:
    """Read the raw batch at ``path`` with the given column types. An unreadable document fails the read.

    With ``whole_lake``, ``path`` is the lake root: all raw batches are read, each row includes its batch ``path``,
    and unreadable documents are skipped. With ``whole_files``, there is one document per file instead of per line.
    """
    if whole_lake:
        df = explode_document_rows(
            parse_documents(scan_raw_batches(spark, path, whole_files)),
            list(types),
            ["path"],
        )
    else:
        parsed_df = parse_documents(
            spark.read.text(path, wholetext=whole_files).withColumnRenamed(
                "value", "body"
            )
        )
        # Embed the check in the data column. A separate filter could be reordered after one that drops the document.
        data = F.when(F.col("readable"), F.col("data")).otherwise(
            F.raise_error(f"{path} is not split JSON")
        )
        df = explode_document_rows(
            parsed_df.withColumns({"data": data, "readable": F.lit(True)}), list(types)
        )
    return cast_columns(df, types)


def scan_parquet_batch(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a curated batch, using its stored schema unless ``schema`` is given."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def scan_raw_zone(spark: SparkSession, lake: str, dataset: str) -> DataFrame:
    """Return ``path, dataset, landed_at, body`` for each document in a dataset's raw zone.

    A batch may be a directory, as written by a load, or a single one-line file, as written by pandas.
    """
    folder = f"{lake}/{dataset}/raw"
    if not exists(spark, folder):
        return create_small_df(spark, [], DOCUMENT_SCHEMA)
    batch_path = batch_path_from_uri(
        F.col("_metadata.file_path"), qualify_path(spark, lake)
    )
    documents = spark.read.text(folder, recursiveFileLookup=True).select(
        batch_path.alias("path"),
        dataset_from_path(batch_path).alias("dataset"),
        to_utc(F.col("_metadata.file_modification_time")).alias("landed_at"),
        F.col("value").alias("body"),
    )
    return documents.where(F.col("path").endswith(".json"))


def scan_raw_batches(
    spark: SparkSession, lake: str, whole_files: bool = False
) -> DataFrame:
    """Read all datasets' raw documents as ``path`` and ``body``: one per line, or per file with ``whole_files``."""
    read = partial(mounted.read_text, whole=whole_files)
    return _scan_batches(
        spark,
        lake,
        "raw",
        "path",
        "body string",
        read,
        format="text",
        wholetext=whole_files,
    )


def scan_curated_batches(spark: SparkSession, lake: str, schema: str) -> DataFrame:
    """Read the curated batches of all datasets, adding each row's ``curated_path``."""
    read = partial(
        mounted.read_parquet, schema=to_arrow_schema(StructType.fromDDL(schema))
    )
    return _scan_batches(
        spark, lake, "transformed", "curated_path", schema, read, format="parquet"
    )


def _scan_batches(
    spark: SparkSession,
    lake: str,
    zone: str,
    name: str,
    schema: str,
    read: mounted.FileReader,
    **options: str | bool,
) -> DataFrame:
    """List and ``read`` small files in a mounted lake on the executors; otherwise use Spark with ``options``."""
    if (root := mounted_folder(spark, lake)) and exists(spark, lake):
        files_df = mounted.list_files(spark, root, zone=zone)
        if mounted.are_small_files(files_df):
            df = mounted.read_files(files_df, root, read, schema)
            return df.select(
                batch_path_from_object(F.col("_file")).alias(name), "*"
            ).drop("_file")
    return _scan_zones(spark, lake, zone, name, schema, **options)


def _scan_zones(
    spark: SparkSession,
    lake: str,
    zone: str,
    name: str,
    schema: str,
    **options: str | bool,
) -> DataFrame:
    zone_glob = f"{escape_glob(lake)}/*/{zone}"
    if not has_glob_match(spark, zone_glob):
        return create_small_df(spark, [], f"{name} string, {schema}")
    df = spark.read.load(zone_glob, schema=schema, recursiveFileLookup=True, **options)
    return df.select(
        batch_path_from_uri(
            F.col("_metadata.file_path"), qualify_path(spark, lake)
        ).alias(name),
        "*",
    )
