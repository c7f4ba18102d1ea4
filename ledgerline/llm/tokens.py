"""Byte-level BPE token ids, with a bounded memory of words seen before."""

from __future__ import annotations

import json

import numpy as np
import tiktoken

#: How a byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies, as character to byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from
    256 up, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE file in the ``tokenizers`` JSON format.

    Its ids are the order of its merges, which is what this needs of the file.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    alphabet = byte_alphabet()
    ranks = {
        bytes(alphabet[c] for c in token): i
        for token, i in spec["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


class WordMemory(dict):
    """Words after a space, to their ids as little-endian 32-bit bytes.

    A word that starts with white space has no ids of its own: how the spaces before it split
    depends on what precedes them. Looking one up raises ``KeyError``.
    """

    def __init__(self, encoding: tiktoken.Encoding, most: int = 200_000):
        super().__init__()
        self.encoding, self.most = encoding, most

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise KeyError(word)
        if len(self) >= self.most:
            self.clear()
        ids = encode_bytes(self.encoding, " " + word)
        if len(word) <= 64:
            self[word] = ids
        return ids


def encode_bytes(encoding: tiktoken.Encoding, text: str) -> bytes:
    """The ids of a text as little-endian 32-bit bytes. Special tokens in it count as such."""
    return np.array(encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()


def token_ids(memory: WordMemory, text: str | None) -> bytes:
    """The ids of a whole text as little-endian 32-bit bytes; none for null."""
    if not text:
        return b""
    first, *rest = text.split(" ")
    try:
        return encode_bytes(memory.encoding, first) + b"".join(map(memory.__getitem__, rest))
    except KeyError:
        return encode_bytes(memory.encoding, text)


_memories: dict[str, WordMemory] = {}


def word_memory(path: str) -> WordMemory:
    """This process's memory for a vocabulary file, loaded once."""
    if path not in _memories:
        _memories[path] = WordMemory(load_encoding(path))
    return _memories[path]
