"""Runnable jobs over a folder of stored tables, one for each operator of this package.

Each takes a SparkSession and the folder that holds ``documents``, ``labels``,
``benchmark``, ``embeddings`` and ``pages`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import warc_captures
from farebox.llm.byte_bpe import rank_file, token_digests
from farebox.llm.content_regions import extract_pages
from farebox.llm.hamming_search import nearest_vectors, usable_vectors
from farebox.llm.hilbert_shards import hilbert_shards
from farebox.llm.importance_resampling import resample
from farebox.llm.line_quality import quality_with_held_out_part
from farebox.llm.pseudonyms import pseudonymise_documents
from farebox.llm.rank_order_language import language_with_held_out_part
from farebox.llm.ranked_search import ranked_documents
from farebox.llm.semantic_leaks import leaked_items
from farebox.llm.shingle_join import similar_documents
from farebox.llm.sparse_search import highest_products, integer_rows
from farebox.sources.tables import read_table
from farebox.workspace import Workspace, settled


def pseudonym_key() -> bytes:
    """The secret that PSEUDONYM_KEY holds; without one, a fixed key that protects nothing."""
    return os.environ.get("PSEUDONYM_KEY", "not a secret").encode()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.where("id % 50 = 0"), nearest=5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    return quality_with_held_out_part(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sixteen shards of equally many rows, along a Hilbert curve."""
    return hilbert_shards(read_table(spark, data_dir, "documents"), 16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, data_dir, "pages"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for private values."""
    return pseudonymise_documents(read_table(spark, data_dir, "documents"), pseudonym_key())


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return token_digests(read_table(spark, data_dir, "documents"), rank_file())


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, as connected components."""
    return similar_documents(read_table(spark, data_dir, "documents"), words=3, percent=90).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    return language_with_held_out_part(read_table(spark, data_dir, "documents"))


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC records, read the archives back and describe each capture."""
    pages = read_table(spark, data_dir, "pages")
    with Workspace(spark, "archives") as work:
        repeated = work.save(warc_captures.repeated_payloads(pages), "repeated")
        folder = work.path("warc")
        warc_captures.write_archives(pages, repeated, folder)
        captures = warc_captures.assemble_captures(warc_captures.read_archives(spark, folder, payloads=False))
        described = captures.select(
            F.col("metadata")[0]["fields"]["page-id"].cast("long").alias("page_id"),
            "capture_id",
            "response.payload_bytes",
            "response.payload_digest",
            "response.record_type",
            "response.refers_to",
        )
        stored = settled(described, "captures")
    first = stored.select(F.col("capture_id").alias("refers_to"), F.col("page_id").alias("first_page_id"))
    return stored.join(first, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("first_page_id").alias("refers_to")
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words resemble the benchmark's."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), percent=25)


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted words."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), best=10)


def highest_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty highest inner products of every twentieth embedding, in steps of a 64th."""
    rows = integer_rows(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=64)
    return highest_products(rows, rows.where("id % 20 = 0"), nearest=20)
