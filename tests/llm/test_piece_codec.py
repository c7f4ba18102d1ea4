"""The SentencePiece codec against the library, on made-up texts of many kinds."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from ledgerline.llm import queries
from ledgerline.llm.piece_codec import PieceCodec, StretchMemory, encode_and_decode

TEXTS = [
    "", " ", "  ", "▁", " ▁ a▁b", "Hello  world\n\tand </s> <0x0A> <unk>", " " * 50 + "x", "a" * 3000, "\x00b", "½ é ñ 中文 한국어 🙂👨‍👩‍👧",
    "naïve " * 20_000,
]
ALPHABETS = ["etaoinshr  ", "abc XYZ,.'", "  ▁▁a", "0123456789., ()$", "日本語の中文한국 ", "éüßñ ndert \n\t", "<>{}[]();=_/* if", " ́a‍🙂привет"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def test_ids_and_texts_equal_the_library(path, library):
    codec, rng = PieceCodec(path), random.Random(8)
    pieces = [p.replace("▁", " ") for p in codec.id]
    made = ["".join(rng.choices(rng.choice([*ALPHABETS, pieces]), k=rng.randint(1, 30))) for _ in range(8000)]
    for text in [*TEXTS, *made]:
        ids = library.encode(text, add_eos=True)
        assert codec.encode(text) == ids
        assert codec.decode(ids) == library.decode(ids)


def test_rows_keep_their_columns(spark, path, library):
    values = [None, *TEXTS, TEXTS[5]]
    df = spark.createDataFrame([(i, t, "old", 0) for i, t in enumerate(values)], "doc_id long, text string, IDS string, other int")
    got = encode_and_decode(df, path)
    assert got.columns == ["doc_id", "text", "other", "n_tokens", "ids", "decoded"]
    for r in got.collect():
        ids = library.encode(values[r.doc_id] or "", add_eos=True)
        assert (r.n_tokens, r.ids, r.decoded) == (len(ids), " ".join(map(str, ids)), library.decode(ids))
    assert encode_and_decode(df.limit(0), path).count() == 0


def test_a_small_memory_forgets_and_stays_right(path):
    memory = StretchMemory(PieceCodec(path), most_kept=8)
    for word in ["▁one", "▁two", "▁three", "▁four", "▁five", "▁one", "▁six", "▁" + "x" * 100] * 3:
        ids = memory.codec.encode_stretch(word)
        assert memory[word][:2] == (len(ids), " ".join(map(str, ids)))
        assert len(memory) <= 4 and len(memory.older) <= 4


def test_document_digests(spark, tiny_dir, library):
    got = {r.doc_id: r for r in queries.document_piece_digests(spark, tiny_dir).collect()}
    for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect():
        ids = library.encode(r.text or "", add_eos=True)
        assert got[r.doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[r.doc_id].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
