"""From raw documents to token ids, in five stages.

Each stage takes the documents that the stage before kept. All but the last return them
with the columns of the ``documents`` table; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.byte_bpe import encode_documents, rank_file
from farebox.llm.jobs import pseudonym_key
from farebox.llm.line_quality import good_documents, learn_quality
from farebox.llm.pseudonyms import pseudonymise_documents
from farebox.llm.semantic_leaks import leaked_items
from farebox.llm.shingle_join import similar_documents
from farebox.sources.tables import read_table
from farebox.workspace import Workspace, settled


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose lines look bad to a model learned from the labelled ones."""
    return good_documents(docs, learn_quality(docs, read_table(spark, data_dir, "labels")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of documents that share four fifths of their five-word shingles.

    Repeated rows count as similar. If several texts have the same doc_id, the id goes only
    when all of them are copies. Documents without words or without a doc_id stay.
    """
    by_id = similar_documents(docs, words=5, percent=80).groupBy("doc_id").agg(
        F.max(F.col("component_id") == F.col("doc_id")).alias("stays"), F.count(F.lit(1)).alias("rows")
    )
    by_id = settled(by_id.where("doc_id is not null and (not stays or rows > 1)"), "copies")
    kept = docs.join(by_id.where("not stays").select("doc_id"), "doc_id", "left_anti")
    repeated = by_id.where("stays").select("doc_id")
    if not repeated.isEmpty():
        once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(once)
    return kept.select(*docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = leaked_items(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(settled(leaks, "leaked"), "doc_id", "left_anti").select(*docs.columns)


def hide_private_values(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms, and count the characters of the new texts."""
    hidden = pseudonymise_documents(docs, pseudonym_key())
    length = F.coalesce(F.length("text").cast("long"), "n_chars")
    return hidden.withColumn("n_chars", length).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: ``doc_id, n_tokens, ids``."""
    return encode_documents(docs, rank_file())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", keep_unleaked),
    ("pseudonyms", hide_private_values),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    with Workspace(spark, "pipeline") as work:
        for name, stage in STAGES[:-1]:
            docs = work.save(stage(spark, docs, data_dir), name)
        name, stage = STAGES[-1]
        return settled(stage(spark, docs, data_dir), name)
