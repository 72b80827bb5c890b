"""Predefined pipelines that run each operator on a data directory's corpus tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.llm import (
    decontamination,
    jaccard,
    language,
    packing,
    paragraphs,
    pii,
    sharding,
    vector_search,
)
from flatlake.llm.pii_patterns import PII_KINDS
from flatlake.llm.token_files import read_token_files, write_token_files
from flatlake.llm.tokens import Vocabulary
from flatlake.storage import create_scratch_folder

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

N_SHARDS = 16
PACKING_END_ID = 1
FILE_END_ID = 0


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: regex match counts by kind, a hash of those matches, and all regex and tagger spans."""

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("matched", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    pii_df = pii.find_pii(docs, pii.fit_tagger(docs))
    return pii_df.withColumn(
        "matched", F.filter("spans", lambda span: span.by_pattern)
    ).select(
        "doc_id",
        *map(count_matches, PII_KINDS),
        F.sha2(format_spans("matched"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and passages from all documents, keeping the first occurrence."""
    return paragraphs.deduplicate_passages(
        read_corpus_table(spark, data_dir, "documents")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return jaccard.cluster_similar_documents(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, in ``doc_id`` order."""
    sized_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(sized_df, N_SHARDS, ["doc_id"], F.col("size")).select(
        *sized_df.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = packing.chunk_documents(
        read_corpus_table(spark, data_dir, "documents"),
        Vocabulary.load(),
        PACKING_END_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page (``page_id``) and each extracted document (``doc_id``).

    The text model is fitted on a sample of the labelled documents. Each table uses its own priors.
    """
    pages, docs = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "documents")
    )
    model = language.fit_text_model(docs)
    page_languages_df = language.identify_languages(
        language.extract_page_features(pages), "page_id", model
    )
    doc_languages_df = language.identify_languages(
        language.extract_document_features(docs), "doc_id", model
    )
    return page_languages_df.unionByName(
        doc_languages_df, allowMissingColumns=True
    ).select("page_id", *doc_languages_df.columns)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through seekable token files and return each one's offset, length and checksum."""
    folder = create_scratch_folder(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        folder,
        Vocabulary.load(),
        FILE_END_ID,
    )
    tokens_df = read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, quantizing to steps of 1/256."""

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"), F.floor(256 * component.cast("double"))
        )

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return vector_search.search(
        vector_search.build_index(vectors),
        vectors.filter(F.col("vec_id") % 50 == 0),
        k=5,
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each document with the benchmark items it contains, allowing edits to up to 20% of the words."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)
