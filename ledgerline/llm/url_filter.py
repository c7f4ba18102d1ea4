"""URL filtering by host and path rules and a weighted vocabulary.

Explicit rules come first: a rule names a host, which stands for its subdomains too, and a path
prefix; the longest fitting rule decides. Other URLs are searched for vocabulary terms with an
Aho-Corasick automaton. One strict term, or several distinct soft terms, blocks the URL.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrow import with_computed

#: Host and path prefix to verdict.
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
#: Terms of which one is enough to block.
STRICT = (
    "spam-farm", "cheap-pills", "casino", "porn", "xxx", "viagra", "cialis", "malware", "phishing",
    "escort", "warez", "keygen",
)
#: Terms that block only together.
SOFT = (
    "ads", "track", "tracker", "banner", "popup", "affiliate", "promo", "cheap", "pills", "spam",
    "farm", "bonus", "jackpot", "betting", "poker", "loan", "payday", "replica", "torrent", "adult",
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule whose host is ``host`` or above it and whose path starts ``path``, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, prefix = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + name)) & F.startswith(path, F.lit(slash + prefix))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def term_finder(strict: Sequence[str], soft: Sequence[str]) -> Callable[[str], tuple[int, int]]:
    """A function counting the distinct strict and soft terms of a text.

    A term counts where no letter or digit touches its ends. Letter case does not matter.
    """
    machine = ahocorasick.Automaton()
    for weight, terms in ((0, soft), (1, strict)):
        for term in terms:
            machine.add_word(term.lower(), (term.lower(), weight))
    if len(machine):
        machine.make_automaton()

    def count(text: str) -> tuple[int, int]:
        text = text.lower()
        found = set()
        for end, (term, weight) in machine.iter(text) if len(machine) else ():
            start = end - len(term)
            if not (start >= 0 and text[start].isalnum()) and not text[end + 1: end + 2].isalnum():
                found.add((term, weight))
        hard = sum(weight for _, weight in found)
        return hard, len(found) - hard

    return count


def judge_urls(
    df: DataFrame,
    url: str = "url",
    rules: Mapping[str, str] = RULES,
    strict: Sequence[str] = STRICT,
    soft: Sequence[str] = SOFT,
    soft_needed: int = 2,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``strict_terms``, ``soft_terms`` and ``verdict`` to each row.

    ``verdict`` is that of the longest fitting rule; without one it is ``block`` for a strict
    term or ``soft_needed`` distinct soft terms, else ``allow``. A null URL, or one without
    ``://``, has an empty host and path; a null URL is allowed. Repeated rows are judged alike;
    input columns named like an added one are replaced.
    """

    def compute() -> Callable[[pa.RecordBatch], list]:
        count = term_finder(strict, soft)

        def step(batch: pa.RecordBatch) -> list:
            found = [count(u or "") for u in batch.column(url).to_pylist()]
            return [[x[0] for x in found], [x[1] for x in found]]

        return step

    counted = with_computed(df, "strict_terms long, soft_terms long", compute)
    address = F.col(f"`{url}`")
    verdict = F.when((F.col("strict_terms") > 0) | (F.col("soft_terms") >= soft_needed), "block").otherwise("allow")
    ruled = longest_rule(url_host(address), url_path(address), list(rules))
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    return counted.withColumns(
        {"host": url_host(address), "path": url_path(address), "rule": ruled}
    ).withColumn("verdict", verdict)
