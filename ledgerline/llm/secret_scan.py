"""Finding secrets in texts: fixed patterns, and character models for what they miss.

Three patterns find assigned passwords and keys, cloud access keys and long hexadecimal strings.
Other long unbroken strings are judged by two first-order Markov models over characters, one of
random strings and one of ordinary identifiers: a string is a secret when its log-likelihood
ratio is above a margin. All work is Spark expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length counts, and the least length. In the order of reporting.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: A cheaper pattern that every match long enough for its kind also fits, to pass over other texts.
SIGNS = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)[\x22']?\x20*[:=]",
    "access": r"AKIA[A-Z0-9]{14}",
    "hex": r"[0-9a-f]{16}",
}
#: Stands for characters that patterns cover, while the rest is searched. A code point that texts do not use.
COVERED = "\ufdd0"
CHARACTERS = "[A-Za-z0-9+/_=-]"
#: Long strings, and shorter ones that a pattern covers in part.
CANDIDATE = f"{CHARACTERS}{{20,}}|(?<={COVERED}){CHARACTERS}{{4,}}|{CHARACTERS}{{4,}}+(?={COVERED})"
RANDOM = "random"
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"
BLOCK = 256


def running_sums(numbers: Column) -> Column:
    """The sum of an array's whole numbers up to each place.

    Spark copies an array to add to it, so sums are built per block, which keeps long arrays cheap.
    """
    def grow(values: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("sums"))
        return F.aggregate(values, start, lambda s, x: F.struct(
            (s["at"] + x).alias("at"), F.concat(s["sums"], F.array(s["at"] + x)).alias("sums")), lambda s: s["sums"])

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda s, x: s + x)

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(BLOCK))
    blocks = F.transform(starts, lambda at: F.slice(numbers, at, BLOCK))
    before = grow(F.concat(F.array(F.lit(0)), F.transform(blocks, total)))
    return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(before) - 1), lambda block, sum_: F.transform(grow(block), lambda x: x + sum_)))


def _search(text: Column, pattern: str, group: int = 0) -> tuple[Column, Column, Column]:
    """The texts between a pattern's matches, the matches, and the length of a group in each."""
    find = F.lit(pattern)
    whole = F.regexp_extract_all(text, find, F.lit(0))
    return F.split(text, pattern), whole, F.transform(F.regexp_extract_all(text, find, F.lit(group)) if group else whole, F.length)


def _spans(found: tuple[Column, Column, Column], kind: str, rank: int, wanted: Callable[[Column, Column], Column]) -> Column:
    """The code point spans of the matches for which ``wanted``, of match and group length, holds."""
    gaps, whole, sizes = found
    ends = running_sums(F.zip_with(F.slice(gaps, 1, F.size(whole)), whole, lambda gap, match: F.length(gap) + F.length(match)))
    rows = F.filter(F.arrays_zip(ends.alias("end"), whole.alias("match"), sizes.alias("size")), lambda r: wanted(r["match"], r["size"]))
    return F.transform(rows, lambda r: F.struct(
        (r["end"] - F.length(r["match"])).alias("start"), F.lit(rank).alias("rank"), r["end"].alias("end"), F.lit(kind).alias("kind"))).cast(SPAN)


def _covered(found: tuple[Column, Column, Column], wanted: Callable[[Column, Column], Column]) -> Column:
    """The text with ``COVERED`` for every character of those matches."""
    gaps, whole, sizes = found
    shown = F.zip_with(whole, sizes, lambda match, n: F.when(wanted(match, n), F.repeat(F.lit(COVERED), F.length(match))).otherwise(match))
    return F.array_join(F.zip_with(gaps, shown, lambda gap, match: F.concat(gap, F.coalesce(match, F.lit("")))), "")


def _characters(text: Column) -> Column:
    """Per pair of neighbouring characters, its place in a 128 by 128 table."""
    codes = F.transform(F.split(text, ""), F.ascii)
    n = F.size(codes)
    return F.zip_with(F.slice(codes, 1, n - 1), F.slice(codes, 2, n - 1), lambda a, b: a * 128 + b)


def labelled_strings(df: DataFrame, key: str = "doc_id", text: str = "text", most: int = 20000) -> DataFrame:
    """Training strings from about ``most`` rows of ``df``: ``string, random``.

    Random ones are digests of the row's key, written in base64, hexadecimal and capitals.
    Ordinary ones are the identifiers and long words of its text, without any that hold a digit
    and so may be secrets themselves.
    """
    rows = df.where(F.col(text).isNotNull())
    share = min(1.0, most / max(rows.count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))
    digest = F.sha2(F.concat(F.lit("key"), F.col(key).cast("string")), 256)
    random = F.array(F.base64(F.unhex(digest)), digest, F.upper(F.conv(F.substring(digest, 1, 15), 16, 36)))
    words = F.regexp_extract_all(text, F.lit(r"(?<![A-Za-z0-9_-])[A-Za-z_-]{8,}(?![A-Za-z0-9_-])"), F.lit(0))
    return chosen.select(F.explode(random).alias("string"), F.lit(True).alias("random")).unionByName(
        chosen.select(F.explode(words).alias("string"), F.lit(False).alias("random")))


def train(labelled: DataFrame) -> list[float]:
    """The log-likelihood ratio of every pair of neighbouring characters, random over ordinary.

    ``labelled`` has ``string`` and ``random``. Pairs are counted with one added to each of the 64
    likely followers, so no pair is impossible. Without samples all ratios are 0.
    """
    pairs = labelled.where(F.length("string") > 1).select("random", F.explode(_characters(F.col("string"))).alias("pair"))
    counts = {True: {}, False: {}}
    for row in pairs.where(F.col("pair").between(0, 128 * 128 - 1)).groupBy("random", "pair").count().collect():
        counts[row["random"]][row["pair"]] = row["count"]
    totals = {label: [sum(pairs.get(a * 128 + b, 0) for b in range(128)) for a in range(128)] for label, pairs in counts.items()}

    def chance(label: bool, pair: int) -> float:
        return (counts[label].get(pair, 0) + 1) / (totals[label][pair // 128] + 64)

    return [round(math.log(chance(True, p) / chance(False, p)), 4) for p in range(128 * 128)]


def find_secrets(
    df: DataFrame, ratios: list[float], text: str = "text", margin: float = 12.0, mark: str = "[SECRET]"
) -> DataFrame:
    """Add ``secrets``, the spans of each text's secrets by start, then kind, and ``redacted``.

    A span has ``start``, ``end`` (exclusive, in code points), ``kind`` and the ``rank`` of its kind. Of
    a long string that patterns cover in part, each other stretch is judged by itself. ``redacted`` is the text
    with ``mark`` for each stretch of secrets. A null or empty text has none and stays as it is. Input
    columns named like an added one are replaced. The work is in proportion to the text.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    none = F.array().cast(SPAN)
    found, names = df.withColumn("__left", whole), []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        def long_enough(match: Column, size: Column, least: int = least) -> Column:
            return size >= least

        signed = F.regexp_like(whole, F.lit(SIGNS[kind]))
        names.append(f"__{kind}")
        # Positions come from the text itself; what earlier patterns cover is covered already.
        found = found.withColumn(names[-1], F.when(signed, _spans(_search(whole, pattern, group), kind, rank, long_enough)).otherwise(none))
        found = found.withColumn("__left", F.when(
            signed, _covered(_search(F.col("__left"), pattern, group), long_enough)).otherwise(F.col("__left")))

    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")

    def secret(match: Column, size: Column) -> Column:
        return F.aggregate(_characters(match), F.lit(0.0), lambda total, pair: total + F.element_at(table, pair + 1)) > margin

    strings = _search(F.col("__left"), CANDIDATE)
    likely = F.regexp_like("__left", F.lit(CANDIDATE))
    found = found.withColumn("__random", F.when(likely, _spans(strings, RANDOM, len(PATTERNS), secret)).otherwise(none))
    hidden = F.when(F.size("__random") > 0, _covered(strings, secret)).otherwise(F.col("__left"))
    return found.withColumns({
        "secrets": F.array_sort(F.concat(*names, "__random")),
        "redacted": F.when(F.col(f"`{text}`").isNotNull(), F.regexp_replace(hidden, f"{COVERED}+", mark)),
    }).drop("__left", "__random", *names)


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
