"""Line-first quality rules: drop bad lines, then reject texts that lose too much.

Each line is judged by itself: decoration with symbols, shouting, navigation menus, one word
repeated over and over, and known boilerplate phrases. Failing lines are removed. A document is
rejected when the removed lines held more than a set share of its words, or when it fails the
base rules (too few words, or too many words inside repeated five-word windows).
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.arrow import with_computed
from ledgerline.llm.words import BLANK, Words, mix, row_slices

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"
#: Notices that carry no content of their own; a line of few words with one of them is dropped.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "skip to content",
    "share on facebook",
)
COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, removed_words long, kept boolean, clean_text string"
)

_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
_notice = re.compile("|".join(map(re.escape, BOILERPLATE)), re.IGNORECASE)
_word = re.compile(f"[^{BLANKS}]+")
_mark = re.compile(r"[#*$%&<>{}\\^~=]")


def line_fails(line: str, words: list[str]) -> bool:
    """Whether a line with these words breaks a line rule."""
    n = len(words)
    if n <= 25 and _notice.search(line):
        return True
    if n < 3:
        return len(_mark.findall(line)) >= 3 * max(n, 1)
    bars = line.count("|") + line.count("»") + line.count("•")
    return (
        2.5 * bars >= n
        or 2 * line.count("!!") >= n
        or len(_mark.findall(line)) >= n
        or (n >= 8 and 2 * sum(map(str.__eq__, words, words[1:])) >= n)
    )


def _repeated(words: Words, width: int = 5) -> np.ndarray:
    """Per text, its words in windows that it holds twice or more."""
    n = len(words.start)
    text = np.repeat(np.arange(len(words.count)), words.count)
    usable = np.arange(n) + width <= words.first[1:][text]
    window = mix(words.windows(width) ^ mix(text.astype(np.uint64) + np.uint64(1)))[usable]
    order = np.argsort(window)
    ranked = window[order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(ranked), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(n + width + 1, dtype=np.int64)
    starts = np.flatnonzero(usable)[twice]
    change[starts] += 1
    change[starts + width] -= 1
    covered = np.concatenate(([0], np.cumsum(np.cumsum(change)[:n] > 0)))
    return covered[words.first[1:]] - covered[words.first[:-1]]


def _judge(text: str | None) -> tuple[int, int, str | None]:
    """Repeated lines, removed words and the text without its failing lines."""
    if text is None:
        return 0, 0, None
    seen: set[str] = set()
    kept, repeats, removed = [], 0, 0
    for line in text.split("\n"):
        if line.strip(BLANKS):
            repeats += line in seen
            seen.add(line)
            words = _word.findall(line)
            if line_fails(line, words):
                removed += len(words)
                continue
        kept.append(line)
    return repeats, removed, "\n".join(kept)


def clean_lines(
    df: DataFrame,
    text: str = "text",
    most_removed: float = 0.5,
    least_words: int = 10,
    most_repeated: float = 0.2,
) -> DataFrame:
    """Add quality measures, a verdict and the cleaned text to each row of ``df``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` measure the
    text as given. ``base_failed`` is true below ``least_words`` words or when over
    ``most_repeated`` of them lie in repeated five-word windows. ``kept`` is false for those, and
    when line rules remove over ``most_removed`` of the words. ``clean_text`` is the text without
    failing lines. A null text counts as empty: it fails the base rules and its ``clean_text`` is
    null. Repeated rows are judged alike; input columns named like an added one are replaced.
    """

    def compute() -> Callable[[pa.RecordBatch], list]:
        def step(batch: pa.RecordBatch) -> list:
            column = batch.column(text)
            measures = []
            for raw, at in row_slices(column):
                words = Words(raw, at)
                chars = words.per_text(~BLANK[raw] & ((raw & 0xC0) != 0x80))
                measures.append((words.count, chars, words.per_text(_symbol[raw]), _repeated(words)))
            if not measures:
                return [[] for _ in range(9)]
            n, chars, symbols, repeated = (np.concatenate(x) for x in zip(*measures, strict=True))
            lines = [_judge(t) for t in column.to_pylist()]
            removed = np.array([x[1] for x in lines], dtype=np.int64)
            failed = (n < least_words) | (repeated > most_repeated * n)
            kept = ~failed & (removed <= most_removed * n)
            return [n, chars, symbols, [x[0] for x in lines], repeated, failed, removed, kept,
                    [x[2] for x in lines]]

        return step

    return with_computed(df, COLUMNS, compute)
