"""The corpus operators applied to the tables of a data folder.

Each query takes ``(spark, data_dir)``. Vocabulary files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    cover_trees,
    language_id,
    line_cleaning,
    overlap_join,
    packing,
    piece_codec,
    pivot_index,
    prefix_bpe,
    secret_scan,
    site_lines,
    target_sampling,
    token_counts,
    url_filter,
)
from ledgerline.session import work_dir
from ledgerline.sources.files import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copies among all documents, by shared five-word windows."""
    return overlap_join.link_copies(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all vectors, by cosine."""
    return pivot_index.near_duplicates(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version, from one committed batch."""
    docs = read_table(spark, data_dir, "documents").select("source", "lang", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), "byte_bpe_50k")
    store = work_dir(spark, "token-totals")
    token_counts.commit_batch(token_counts.signed_changes(None, counted), store, "documents")
    return token_counts.token_totals(spark, store)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts by kind, all spans, and a digest of the pattern spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ratios = secret_scan.train(secret_scan.labelled_strings(docs))
    found = secret_scan.find_secrets(docs, ratios)
    kinds = [kind for kind, *_ in secret_scan.PATTERNS]

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("secrets", lambda s: s["rank"] < len(kinds))
    return found.select(
        "doc_id",
        *map(count, kinds),
        F.sha2(secret_scan.written(fixed), 256).alias("base_sha256"),
        secret_scan.written(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and the verdict of the line rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_cleaning.clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "removed_words")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of 1024, one row per piece."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack_texts(docs, tokenizer_file("byte_bpe_50k.json"), ids=False).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document. A fifth of them, by id, is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def documents_without_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats over its documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return site_lines.drop_site_lines(docs)


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text that they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = prefix_bpe.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages).select(
        "page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short code for every usable vector, its error, and the errors of its label together."""
    coded, books = cover_trees.encode_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    per_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(cover_trees.written(books)).alias("codebooks_sha256"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and the rank of those drawn by it."""
    return target_sampling.resample(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))


def document_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts and digests of every document's ids and of the text that they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = piece_codec.encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
