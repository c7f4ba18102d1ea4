"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts, counted from labelled texts, that grows deeper only where
the texts held a context often enough. A byte is coded in its longest known context, with an escape to
the next shorter one when it was never seen there. The counts are frozen before use, so every byte
has one exact code length per language, and a text belongs to the language that codes it in the
fewest bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrow import with_computed
from ledgerline.llm.words import mix, row_slices
from ledgerline.session import ensure_workers_import

UNDETERMINED = "und"
#: Bytes of the longest contexts.
DEPTH = 4
#: How often a language's texts must hold a context for it to have a node.
LEAST = 30
_ascii_letter = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def grams(raw: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` bytes that end at each place, as one number; places too near the start mean nothing."""
    out = np.zeros(len(raw), dtype=np.int64)
    for back in range(min(length, len(raw))):
        out[back:] |= raw[: len(raw) - back].astype(np.int64) << (8 * back)
    return out | (length << 48)


class Lookup:
    """The places of distinct numbers in a list, found by hashing whole arrays at once."""

    def __init__(self, keys: np.ndarray):
        size = 1 << max(4, int(2 * len(keys)).bit_length())
        self.keys, self.mask = np.append(keys, -1), size - 1
        self.slots = np.full(size, len(keys), dtype=np.int32)
        left, at = np.arange(len(keys)), self._first(keys)
        while len(left):
            free = self.slots[at] == len(keys)
            self.slots[at[free]] = left[free]  # of several the last one stays
            lost = self.slots[at] != left
            left, at = left[lost], (at[lost] + 1) & self.mask

    def _first(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) & np.uint64(self.mask)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or the number of keys for others."""
        at = self._first(keys)
        found = self.slots[at]
        open_ = np.flatnonzero((self.keys[found] != keys) & (found < len(self.keys) - 1))
        while len(open_):
            at[open_] = (at[open_] + 1) & self.mask
            found[open_] = self.slots[at[open_]]
            place = found[open_]
            open_ = open_[(self.keys[place] != keys[open_]) & (place < len(self.keys) - 1)]
        return found


@dataclass
class CodeLengths:
    """Frozen statistics of all languages.

    For each length of context there are two tables: the bits of every byte seen in a context, all escapes
    included, and the bits of leaving a context. Each has a row per known number and a last row for others.
    """

    languages: list[str]
    seen: list[tuple[Lookup, np.ndarray]]
    leave: list[tuple[Lookup, np.ndarray]]


def sample_labelled(df: DataFrame, text: str, lang: str, most: int) -> DataFrame:
    """About ``most`` distinct texts of each language, chosen by a hash of the text; all of a rarer one."""
    labelled = df.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = labelled.groupBy(lang).agg(F.count_distinct(F.xxhash64(text)).alias("__texts"))
    share = F.pmod(F.xxhash64(text), F.lit(1 << 20)) * F.col("__texts") < F.lit(most << 20)
    # One row per language, so the texts themselves stay where they are.
    return labelled.select(lang, text).join(F.broadcast(sizes), lang).where(share).select(lang, text).distinct()


def count_contexts(df: DataFrame, text: str, lang: str, depth: int, least: int) -> DataFrame:
    """How often each byte follows each context: ``lang, gram, n``, for contexts held ``least`` times or more.

    A gram is a context of up to ``depth`` bytes and the byte after it. The empty context always counts.
    """
    ensure_workers_import(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = batch.column(0), batch.column(1)
            for name in langs.unique().to_pylist():
                mine = texts.filter(pa.compute.equal(langs, name))
                for raw, at in row_slices(mine, 4 << 20):
                    into = np.arange(len(raw)) - np.repeat(at[:-1], np.diff(at))  # place in its own text
                    for length in range(1, depth + 2):
                        values, n = np.unique(grams(raw, length)[into >= length - 1], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * len(values), pa.string()), pa.array(values), pa.array(n)],
                            names=["lang", "gram", "n"])

    counts = df.select(text, lang).mapInArrow(run, "lang string, gram long, n long")
    summed = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    held = summed.groupBy("lang", F.shiftright("gram", 8).alias("context")).agg(F.sum("n").alias("held")).where(
        (F.col("held") >= least) | (F.col("context") == 1 << 40))
    return summed.withColumn("context", F.shiftright("gram", 8)).join(held, ["lang", "context"]).select("lang", "gram", "n")


def train(df: DataFrame, text: str = "text", lang: str = "lang", most: int = 5000, depth: int = DEPTH, least: int = LEAST) -> CodeLengths:
    """Learn from about ``most`` distinct labelled texts per language. Rows without text or language are skipped."""
    rows = count_contexts(sample_labelled(df, text, lang, most), text, lang, depth, least).toPandas()
    names = sorted(rows["lang"].unique())
    spoken, gram, n = rows["lang"].map({x: i for i, x in enumerate(names)}).to_numpy(np.int64), rows["gram"].to_numpy(np.int64), rows["n"].to_numpy(np.float64)
    seen, leave = [], []
    shorter = np.full((1, len(names)), 8.0, dtype=np.float32)  # a byte of no context: one of 256
    for length in range(1, depth + 2):
        mine = gram >> 48 == length
        keys, place = np.unique(gram[mine], return_inverse=True)
        contexts, of = np.unique(keys >> 8, return_inverse=True)
        counts, total, kinds = np.zeros((len(keys), len(names))), np.zeros((len(contexts), len(names))), np.zeros((len(contexts), len(names)))
        counts[place, spoken[mine]] = n[mine]
        np.add.at(total, of, counts)
        np.add.at(kinds, of, counts > 0)
        # Bits of leaving a context; a language without it leaves for nothing.
        out = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / np.maximum(total + kinds, 1)), 0.0)
        below = keys & ((1 << 8 * (length - 1)) - 1) | (length - 1) << 48
        before = shorter[seen[-1][0].find(below)] if seen else np.repeat(shorter, len(keys), axis=0)
        direct = -np.log2(np.maximum(counts, 1) / np.maximum(total + kinds, 1)[of])
        bits = np.where(counts > 0, direct, out[of] + before).astype(np.float32)
        shorter = np.append(bits, np.zeros((1, len(names)), np.float32), axis=0)
        seen.append((Lookup(keys), shorter))
        leave.append((Lookup(contexts), np.append(out, np.zeros((1, len(names))), axis=0).astype(np.float32)))
    return CodeLengths(names, seen, leave)


def code_bytes(model: CodeLengths, raw: np.ndarray, into: np.ndarray) -> np.ndarray:
    """The bits of each byte in each language. ``into`` tells how far into its text each byte is."""
    bits = np.zeros((len(raw), len(model.languages)), dtype=np.float32)
    left = np.arange(len(raw))
    for length in range(len(model.seen), 0, -1):
        (seen, cost), (contexts, leaving) = model.seen[length - 1], model.leave[length - 1]
        deep = into[left] >= length - 1
        key = grams(raw, length)[left]
        place = np.where(deep, seen.find(key), len(cost) - 1)
        known = place < len(cost) - 1
        bits[left[known]] += cost[place[known]]
        out = deep & ~known
        bits[left[out]] += leaving[contexts.find(key[out] >> 8)]
        left = left[~known]
    bits[left] += 8
    return bits


def code_texts(model: CodeLengths, raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The bits that each text takes in each language. Long texts are coded in runs of bounded size."""
    of = np.repeat(np.arange(len(at) - 1), np.diff(at))
    into = np.arange(len(raw)) - at[of]
    total = np.zeros((len(at) - 1, len(model.languages)))
    step = (1 << 22) // len(model.languages) + 1
    for start in range(0, len(raw), step):
        lead = min(start, len(model.seen))  # bytes before the run, as contexts
        bits = code_bytes(model, raw[start - lead: start + step], into[start - lead: start + step])[lead:]
        mine = of[start: start + step]
        first = np.flatnonzero(np.diff(mine, prepend=-1))
        total[mine[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.float64)
    return total


def identify(df: DataFrame, model: CodeLengths, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row.

    ``score`` is the predicted language's probability if all were equally likely before. A null
    text, one without letters, or a model without languages gives ``und`` and 0. Equal code
    lengths go to the first language by name. Input columns named like an added one are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute() -> Callable[[pa.RecordBatch], list]:
        frozen = shared.value

        def step(batch: pa.RecordBatch) -> list:
            column, names, scores = batch.column(text), [], []
            for raw, at in row_slices(column, 1 << 20):
                letters = np.concatenate(([0], np.cumsum(_ascii_letter[raw])))
                plain = letters[at[1:]] > letters[at[:-1]]
                bits = code_texts(frozen, raw, at) if frozen.languages else None
                for i, sure in enumerate(plain):
                    lettered = sure or any(map(str.isalpha, raw[at[i]: at[i + 1]].tobytes().decode()))
                    if bits is None or not lettered:
                        names.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    best = int(bits[i].argmin())
                    names.append(frozen.languages[best])
                    scores.append(float(1 / np.exp2(np.maximum(bits[i, best] - bits[i], -1000)).sum()))
            return [names, scores]

        return step

    return with_computed(df, "lang_pred string, score double", compute)
