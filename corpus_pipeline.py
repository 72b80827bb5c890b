"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <data directory> <output directory>

The data directory contains ``documents.parquet`` and ``benchmark.parquet``. Each stage reads the output of the
previous stage, and its result is materialized as Parquet under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.llm import decontamination, jaccard, language, packing, pii
from flatlake.llm.plans import PACKING_END_ID, read_corpus_table
from flatlake.llm.tokens import Vocabulary
from flatlake.llm.workspace import materialize
from flatlake.session import create_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, have no letters or are not confidently identified as a corpus language."""
    return language.filter_by_language(docs, language.fit_text_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Nothing is dropped if the benchmark is empty."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. All rows are preserved, and null text stays null."""
    return pii.mask_pii(docs, pii.fit_tagger(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    return packing.pack_pieces(
        packing.chunk_documents(docs, Vocabulary.load(), PACKING_END_ID)
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory. Empty input produces an empty result."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), name)
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mask and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the padded sequences, as Parquet"
    )
    args = parser.parse_args()
    packed_chunks = run(create_session(), args.data_dir)
    packing.assemble_sequences(packed_chunks, pad_id=PACKING_END_ID).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
