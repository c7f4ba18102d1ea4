"""Preparing a document table for training: five stages, each stored before the next one reads it.

The stages drop documents of poor quality, remove lines that a source repeats, keep one document of
each group of near copies, replace secrets, and pack what is left into sequences. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import line_cleaning, overlap_join, packing, queries, secret_scan, site_lines
from ledgerline.session import work_dir
from ledgerline.sources.files import read_table


def _with_text(docs: DataFrame, changed: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` from ``changed``, with the new text and its length."""
    return changed.withColumns({"text": F.col(text), "n_chars": F.length(text).cast("long")}).select(docs.columns)


def clean_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    return _with_text(docs, line_cleaning.clean_lines(docs).where("kept"), "clean_text")


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats."""
    return _with_text(docs, site_lines.drop_site_lines(docs), "text")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies.

    If ids are null or repeated, rows are told apart by a number instead, stored so that it stays the same.
    """
    unclear = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR doc_id IS NULL")
    if unclear.isEmpty():
        copies = overlap_join.link_copies(docs).where("doc_id != component_id")
        return docs.join(copies, "doc_id", "left_anti")
    folder = work_dir(spark, "one-copy")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = overlap_join.link_copies(rows, "__row").join(rows.select("__row", "doc_id"), "__row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"]
    kept = groups.groupBy("component_id").agg(first.alias("__row"))
    return rows.join(kept, "__row", "left_semi").select(docs.columns)


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a mark in place of each secret."""
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.labelled_strings(docs)))
    return _with_text(docs, found, "redacted")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their token ids and their places in sequences."""
    return packing.pack_texts(docs.select("doc_id", "text"), queries.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", clean_quality),
    ("line dedup", drop_site_lines),
    ("n-gram Jaccard join", keep_one_copy),
    ("secret scans", replace_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the last one's result."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
