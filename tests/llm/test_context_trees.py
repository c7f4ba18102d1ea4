"""Code lengths of context trees against a plain computation from counts, on made-up texts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from ledgerline.llm import language_id, queries
from ledgerline.llm.words import row_slices

SPOKEN = {"a": ["abracadabra cab", "a cad, a bar ", "über alles"] * 4, "b": ["bananas and pans", "nab a man", "ñandú"] * 3 + ["x"]}


def plain_bits(texts, text, depth, least):
    """Bits of a text under prediction by partial matching with contexts of up to ``depth`` bytes."""
    follow = defaultdict(Counter)
    for t in {t.encode() for t in texts}:
        for i in range(len(t)):
            for d in range(min(i, depth) + 1):
                follow[d, t[i - d: i]][t[i]] += 1
    total = 0.0
    for i, byte in enumerate(text):
        for d in range(min(i, depth), -1, -1):
            seen = follow.get((d, text[i - d: i]), Counter())
            if d and seen.total() < least or not seen:
                continue
            whole = seen.total() + len(seen)
            if byte in seen:
                total -= math.log2(seen[byte] / whole)
                break
            total -= math.log2(len(seen) / whole)
        else:
            total += 8
    return total


def test_code_lengths_equal_plain_matching(spark):
    df = spark.createDataFrame([(lang, t) for lang, ts in SPOKEN.items() for t in ts], "lang string, text string")
    texts = ["", "a", "banana cadabra", "zz über ñ", "abracadabra" * 50]
    for depth, least in ((4, 3), (0, 1), (2, 1)):
        model = language_id.train(df, depth=depth, least=least)
        [(raw, at)] = row_slices(pa.array(texts))
        got = language_id.code_texts(model, raw, at)
        want = [[plain_bits(SPOKEN[lang], t.encode(), depth, least) for lang in "ab"] for t in texts]
        assert np.allclose(got, want, rtol=1e-4)


def test_lookup_finds_every_key():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 1 << 50, 5000))
    found = language_id.Lookup(keys).find(np.concatenate((keys, keys + 1)))
    assert (found[: len(keys)] == np.arange(len(keys))).all()
    assert (found[len(keys):] == np.where(np.isin(keys + 1, keys), np.searchsorted(keys, keys + 1), len(keys))).all()


def test_held_out_documents_are_told_apart(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").where("lang IS NOT NULL AND length(text) > 40").select("doc_id", "lang")
    found = queries.document_languages(spark, sf_dir).where("held_out").join(docs, "doc_id").collect()
    assert len(found) > 50 and sum(r.lang == r.lang_pred for r in found) > 0.98 * len(found)
