"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import corpus_pipeline


def test_one_copy_is_kept_whatever_the_ids(spark):
    copied, other, third = ("one two three four five six", "they have not had this before now", "from the river to the old town")
    rows = [(7, copied), (7, copied), (3, copied), (None, copied), (None, other), (5, third), (5, third), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, copied), (None, other), (5, third), (None, None)], key=str)


TALE = "It was on the way to the old town that they had their first view of the river, and of the boats on it."


def test_stages_keep_clean_documents_and_their_columns(spark):
    # Made-up documents: one has a made-up key, two are near copies, one is too short.
    rows = [(i, f"menu of the site\nPage {i}. {' '.join(reversed(TALE.split()[i:]))} {TALE}", "a") for i in range(8)]
    rows += [(20, f"{TALE} password = hunter2hunter2hunter2", "b"), (21, f"{TALE} And more of it.", "c"), (22, f"{TALE} And more of it!", "c"),
             (23, "short", "c"), (24, None, None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, source string, n_chars long")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        empty = stage(spark, docs.limit(0), "")
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        assert empty.count() == 0 and empty.columns == docs.columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert all(r.n_chars == len(r.text) for r in docs.collect())
    assert set(kept["quality rules"]) == {*range(8), 20, 21, 22}
    assert not any("menu" in t for i, t in kept["line dedup"].items() if i < 8)
    assert 22 not in kept["n-gram Jaccard join"] and 21 in kept["n-gram Jaccard join"]
    assert kept["secret scans"][20] == f"{TALE} [SECRET]"
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {p.doc_id for p in pieces} == set(kept["secret scans"])


def test_the_whole_pipeline_fills_sequences_without_gaps(spark, tiny_dir):
    filled = {}
    for p in sorted(corpus_pipeline.run(spark, tiny_dir).collect(), key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length
        filled[p.sequence_id] = p.offset + p.length
    assert filled and max(filled.values()) <= 1024
