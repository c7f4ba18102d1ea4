"""Removing lines that a site repeats over its pages.

A line's frequency is relative to its site: the pages of the site that hold it, divided by all
pages of the site. Menus, notices and teasers come out near their share of pages whatever the
site's size. Pages with equal text count once, and so does each family of near copies among the
pages that hold a line, so variants of a page do not make its own lines common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.overlap_join import clear, link_copies
from ledgerline.session import work_dir

BLANKS = " \t\r\x0b\x0c"
#: Parts into which the pages of each site are dealt while their lines are looked up.
PARTS = 16


def _line_hash(line: Column) -> Column:
    """What tells lines apart: their text without white space at the ends."""
    return F.xxhash64(F.trim(line, F.lit(BLANKS)))


def _with_common(df: DataFrame, common: DataFrame, site: str, text: str) -> DataFrame:
    """``df`` with ``__common``, the hashes of the common lines of each row's site, or null."""
    sites = common.groupBy("__site").agg(F.collect_list("__line").alias("__common"))
    # Each site's few lines go to every part of its pages, so a large site is spread over tasks.
    sites = sites.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    part = F.pmod(F.xxhash64(text), F.lit(PARTS))
    return df.join(sites, (F.col(f"`{site}`") == F.col("__site")) & (part == F.col("__part")), "left")


def common_lines(df: DataFrame, site: str, text: str, most_share: float, least_pages: int) -> DataFrame:
    """The hashes of each site's common lines: ``__site, __line``.

    A site has at most its mean number of lines per page divided by ``most_share`` of them. Lines
    are first counted by pages. Counting families can only lower that, so near copies are looked
    for only among the pages that hold a line found common by pages.
    """
    spark, folder = df.sparkSession, work_dir(df.sparkSession, "site-lines")
    hashes = F.array_distinct(F.transform(F.split(text, "\n"), _line_hash))
    pages = df.where(F.col(site).isNotNull() & F.col(text).isNotNull()).select(
        F.col(site).alias("__site"), F.xxhash64(text).alias("__page"), hashes.alias("__lines"))
    totals = pages.groupBy("__site").agg(F.count_distinct("__page").alias("__pages"))
    held = pages.select("__site", "__page", F.explode("__lines").alias("__line")).where(
        F.col("__line") != F.xxhash64(F.lit("")))
    counts = held.groupBy("__site", "__line").agg(F.count_distinct("__page").alias("__holding"))
    often = (F.col("__holding") >= least_pages) & (F.col("__holding") > most_share * F.col("__pages"))
    counts.join(totals, "__site").where(often).drop("__holding").write.parquet(f"{folder}/by-page")
    by_page = spark.read.parquet(f"{folder}/by-page")

    holders = _with_common(df.select(site, text), by_page, site, text).select(
        "__site", F.xxhash64(text).alias("__page"), F.col(text).alias("__text"),
        F.array_intersect(hashes, "__common").alias("__lines")).where(F.size("__lines") > 0)
    holders.groupBy("__page").agg(F.first("__text").alias("__text")).write.parquet(f"{folder}/holders")
    families = link_copies(spark.read.parquet(f"{folder}/holders"), "__page", "__text")
    held = holders.select("__site", "__page", F.explode("__lines").alias("__line")).distinct()
    counts = held.join(families, "__page").groupBy("__site", "__line").agg(
        F.count_distinct("component_id").alias("__holding"))
    counts.join(by_page, ["__site", "__line"]).where(often).select("__site", "__line").write.parquet(f"{folder}/common")
    clear(spark, folder, ("by-page", "holders"))
    return spark.read.parquet(f"{folder}/common")


def drop_site_lines(
    df: DataFrame,
    site: str = "source",
    text: str = "text",
    most_share: float = 0.01,
    least_pages: int = 5,
) -> DataFrame:
    """``df`` with site-wide lines removed from ``text``, and ``dropped_lines`` added.

    A line goes from every page of its site when at least ``least_pages`` pages and over
    ``most_share`` of the pages of the site hold it, white space at its ends aside. Near copies of
    one page count as one page that holds it. A page with nothing but such lines is left empty.
    Pages without a site or text stay as they are. Repeated rows are treated alike; an input
    column ``dropped_lines`` is replaced.
    """
    df = df.drop("dropped_lines")
    joined = _with_common(df, common_lines(df, site, text, most_share, least_pages), site, text)
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("__common", _line_hash(line)))
    use = F.col("__common").isNotNull() & F.col(text).isNotNull()
    return joined.withColumn("__kept", F.when(use, kept)).withColumn(
        "dropped_lines", F.when(use, F.size(lines) - F.size("__kept")).otherwise(0).cast("long")
    ).withColumn(text, F.when(use, F.array_join("__kept", "\n")).otherwise(F.col(text))).select(*df.columns, "dropped_lines")
