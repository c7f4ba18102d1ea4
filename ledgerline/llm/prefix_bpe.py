"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word, BPE's result has one last token, and that token is the only one that
both ends the prefix and fits the last token before it. So one pass over the word, with all
vocabulary matches that end at each position, stores the last token of every prefix; following
them back from the end gives the ids. Two tokens fit when BPE on their joined text would never
merge across their boundary, which the order of the merges decides.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerline.llm.arrow import with_computed

NEVER = 1 << 60
#: Stands for the end of a word inside the matcher; byte-level texts hold no such character.
END = "\n"

#: The byte-level alphabet: printable bytes stand for themselves, the others for characters from 256 on.
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
ALPHABET = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}


def latin_splitter(spec: dict) -> Callable[[str], list[str]] | None:
    """What the file does to a stretch of printable Latin characters, as one function.

    For files that at most lower-case such a stretch, and split it by one pattern into byte-level
    words; None for others. Below U+0250 the letters are the same in every version of Unicode.
    """
    match spec["pre_tokenizer"]:
        case {"pretokenizers": [
            {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]}:
            find = regex.compile(pattern).findall
        case _:
            return None
    steps = (spec["normalizer"] or {}).get("normalizers", [])
    kinds = [s["type"] for s in steps if s != {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}]
    if sorted(kinds) != ["Lowercase", "NFC"]:
        return None

    def split(part: str) -> list[str]:
        if part.isascii():
            return [part.lower()] if part.isalpha() else find(part.lower())
        return [w.encode().decode("latin-1").translate(ALPHABET) for w in find(part.lower())]

    return split


class PrefixEncoder:
    """Encodes words by the vocabulary and merges of a ``tokenizers`` JSON file."""

    def __init__(self, path: str, most_kept: int = 400_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.name = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self.rank[a, b] = rank
            self.parts.setdefault(whole, (a, b, rank))
        self.sound: dict[int, bool] = {}
        self.matcher = ahocorasick.Automaton()
        for token, i in vocab.items():
            if token not in self.special and self._is_sound(i):
                shown = token[: -len(self.suffix)] + END if self.suffix and token.endswith(self.suffix) else token
                self.matcher.add_word(shown, (i, len(shown)))
        self.matcher.make_automaton()
        self.splitter = Tokenizer.from_file(path)
        self.normalizer, self.pre_tokenizer = self.splitter.normalizer, self.splitter.pre_tokenizer
        self.split_latin = latin_splitter(spec)
        self.most_kept = most_kept
        self.fitting: dict[tuple[int, int], bool] = {}
        self.words: dict[str, list[int]] = {}

    def _apart(self, a: int, b: int, until: int = NEVER) -> bool:
        """Whether no merge joins the end of token ``a`` to the start of ``b`` before merge ``until``."""
        ends_a, ends_b = until, until  # when the piece at the boundary on each side is merged away
        while True:
            joined = self.rank.get((a, b), NEVER)
            # Of equal merges the leftmost comes first, which here is the one across the boundary.
            if joined < ends_a and joined <= ends_b:
                return False
            made_a = self.parts[a][2] if a in self.parts else -1
            made_b = self.parts[b][2] if b in self.parts else -1
            if made_a < 0 and made_b < 0:
                return True
            if made_a > made_b:  # go back to before the later of the two was made
                a, ends_a = self.parts[a][1], made_a
            else:
                b, ends_b = self.parts[b][0], made_b

    def _is_sound(self, token: int) -> bool:
        """Whether BPE turns the token's own text into that one token."""
        if token not in self.sound:
            a, b, made = self.parts.get(token, (-1, -1, -1))
            self.sound[token] = made < 0 or (self._is_sound(a) and self._is_sound(b) and self._apart(a, b, made))
        return self.sound[token]

    def _fits(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before``, remembered for the next time."""
        if len(self.fitting) >= self.most_kept:
            self.fitting.clear()
        self.fitting[before, token] = fits = self._apart(before, token)
        return fits

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, given in the byte-level alphabet."""
        shown = word + END if self.suffix else word
        last: list[tuple[int, int] | None] = [None] * (len(shown) + 1)
        known = self.fitting.get
        for end, match in self.matcher.iter(shown):
            if last[end + 1] is None:
                token, length = match
                if length > end:
                    last[end + 1] = match
                    continue
                before = last[end + 1 - length]
                if before is not None:
                    fits = known((before[0], token))
                    if fits or (fits is None and self._fits(before[0], token)):
                        last[end + 1] = match
        ids, at = [], len(shown)
        while at:
            if last[at] is None:
                raise ValueError(f"the vocabulary has no tokens for {word!r}")
            token, length = last[at]
            ids.append(token)
            at -= length
        ids.reverse()
        return ids

    def recall_word(self, word: str) -> list[int]:
        """The ids of one word, remembered for the next time."""
        if word not in self.words:
            if len(self.words) >= self.most_kept:
                self.words.clear()
            self.words[word] = self.encode_word(word)
        return self.words[word]

    def encode(self, text: str) -> list[int]:
        """The ids of a text without special tokens around it; special tokens inside it count as such."""
        ids: list[int] = []
        for special, part in self._segments(text):
            if special:
                ids.append(self.special[part])
                continue
            clean = self.normalizer.normalize_str(part) if self.normalizer else part
            for word, _ in self.pre_tokenizer.pre_tokenize_str(clean):
                ids.extend(self.recall_word(word))
        return ids

    def _segments(self, text: str) -> list[tuple[bool, str]]:
        out = [(False, text)]
        for token in self.special:
            if token in text:
                out = [
                    x for special, part in out
                    for x in ([(True, part)] if special else
                              [y for i, piece in enumerate(part.split(token))
                               for y in (([(True, token)] if i else []) + [(False, piece)])])
                ]
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of the ids as the file's tokenizer writes it, special tokens included.

        For a file without a decoder that is its tokens with a space between them.
        """
        if self.splitter.decoder is None:
            return " ".join(self.name[i] for i in ids)
        return self.splitter.decode(ids, skip_special_tokens=False)


#: Marks that often follow a word.
CLOSING = (".", ",")


class TextMemory(dict):
    """Stretches of text without spaces, to the number of their ids, the ids and the tokens as text.

    When half of what may be kept is new, the older half is forgotten, so frequent stretches stay.
    """

    def __init__(self, encoder: PrefixEncoder):
        super().__init__()
        self.encoder = encoder
        # Marks that the file splits off from the word before them.
        self.closing = [m for m in CLOSING if encoder.split_latin and encoder.split_latin(f"a{m}") == ["a", m]]
        self.older: dict[str, tuple[int, str, str]] = {}

    def __missing__(self, part: str) -> tuple[int, str, str]:
        if part[-1:] in self.closing and part[-2:-1].isalpha():
            word, mark = self[part[:-1]], self[part[-1]]
            return word[0] + mark[0], f"{word[1]} {mark[1]}", f"{word[2]} {mark[2]}"
        found = self.older.get(part) or self._encode(part)
        if len(self) >= self.encoder.most_kept // 2:
            self.older = dict(self)
            self.clear()
        if len(part) <= 64:
            self[part] = found
        return found

    def _encode(self, part: str) -> tuple[int, str, str]:
        encoder = self.encoder
        latin = encoder.split_latin and part and part.isprintable() and max(part) < "\u0250"
        if latin and not any(token in part for token in encoder.special):
            words = encoder.split_latin(part)
            # A stretch of one word is remembered here, so not a second time as a word.
            ids = encoder.encode_word(words[0]) if len(words) == 1 else [i for w in words for i in encoder.recall_word(w)]
        else:
            ids = encoder.encode(part)
        return len(ids), " ".join(map(str, ids)), " ".join(map(encoder.name.__getitem__, ids))


_memories: dict[str, TextMemory] = {}


def text_memory(path: str) -> TextMemory:
    """This process's encoder and memory for a vocabulary file, loaded once."""
    if path not in _memories:
        _memories[path] = TextMemory(PrefixEncoder(path))
    return _memories[path]


def encode_and_decode(df: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``ids`` (decimal, with a space between them) and ``decoded`` to each row.

    For vocabularies that drop white space and have no decoder. A null or empty text has no
    tokens and decodes to an empty text. Input columns named like an added one are replaced.
    """

    def compute() -> Callable[[pa.RecordBatch], list]:
        memory = text_memory(tokenizer)

        def step(batch: pa.RecordBatch) -> list:
            out = []
            for t in batch.column(text).to_pylist():
                parts = (t or "").replace("\n", " ").split(" ")
                found = [x for x in map(memory.__getitem__, parts) if x[0]]
                out.append((sum([x[0] for x in found]), " ".join([x[1] for x in found]), " ".join([x[2] for x in found])))
            return [[x[i] for x in out] for i in range(3)]

        return step

    return with_computed(df, "n_tokens long, ids string, decoded string", compute)
