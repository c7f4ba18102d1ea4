"""Exact encoding and decoding with merge-type SentencePiece models.

Such a model joins the best-scored neighbouring pieces until none are left to join, which costs a
queue per text. This encoder gets the same ids by backtracking. It takes the longest piece at each
position, and keeps it if joining it and the piece before it from single characters on gives the
same two pieces again. If no piece fits, it drops the piece before, marks the position as failed and
goes on with that piece's next shorter prefix. No position fails twice, so the work stays in
proportion to the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import groupby, pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.arrow import with_computed

SPACE = "▁"
NEVER = -float("inf")
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: A stretch of Latin letters or of other characters, with the spaces before it.
STRETCH = re.compile(f"{SPACE}*+[{_LATIN}]++|{SPACE}*+[^{_LATIN}{SPACE}]++|{SPACE}++")
#: For models with pieces that reach over the stretches above: everything up to the next space.
WORD = re.compile(f"{SPACE}*+[^{SPACE}]++|{SPACE}++")


class PieceCodec:
    """The pieces of a model file, and the tables that encoding needs."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        if model.normalize(" A  ½\n") != f"{SPACE * 2}A{SPACE * 2}½\n":
            raise ValueError(f"{path} changes texts before it encodes them, which is not supported")
        ids = range(model.get_piece_size())
        names = model.id_to_piece(list(ids))
        self.end = model.eos_id()
        self.bytes = {int(names[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError(f"{path} has no pieces for single bytes, so it cannot encode every text")
        others = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.id = {names[i]: i for i in ids if i not in others}
        self.score = {p: model.get_score(i) for p, i in self.id.items()}
        self.text = {i: p.replace(SPACE, " ").encode() for p, i in self.id.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        if any(c not in self.id for p in self.id for c in p) or any(SPACE in p.lstrip(SPACE) for p in self.id):
            raise ValueError(f"{path} has pieces that hold unknown characters or reach over a space")
        self.stretches = STRETCH if all(STRETCH.fullmatch(p) for p in self.id) else WORD
        self.fitting: dict[tuple[str, str], bool] = {}
        # Pieces that joining never gives cannot occur in a result.
        reachable = {p for p in self.id if self._joins(p)}
        self.matcher = ahocorasick.Automaton()
        for p in reachable:
            self.matcher.add_word(p, (len(p) - 1, p))
        self.matcher.make_automaton()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in reachable), "") for p in reachable}

    def _joins(self, text: str, edge: int = 0) -> bool:
        """Whether joining turns ``text`` into one piece or, with an ``edge``, into the pieces on its two sides."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, NEVER) for a, b in pairwise(parts)]
            best = max(scores)
            at = scores.index(best)  # of equal scores the leftmost comes first
            if best == NEVER or at + 1 == edge:
                return best == NEVER and len(parts) == 1 + (edge > 0)
            edge -= at + 1 < edge
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
        return True

    def _fit(self, before: str, piece: str, most_kept: int = 500_000) -> bool:
        """Whether ``piece`` can follow ``before``, remembered for the next time."""
        if len(self.fitting) >= most_kept:
            self.fitting.clear()
        self.fitting[before, piece] = fits = self._joins(before + piece, len(before))
        return fits

    def _known_pieces(self, text: str) -> list[str]:
        """The pieces of a text that has only characters of the model."""
        longest = [""] * len(text)
        for end, (back, piece) in self.matcher.iter(text):
            longest[end - back] = piece  # longer ones end later
        failed = bytearray(len(text) + 1)
        known = self.fitting.get
        pieces = [""]
        at, piece = 0, longest[0]
        while True:
            if not piece:
                failed[at] = 1
                piece = pieces.pop()
                at -= len(piece)
            else:
                end, before = at + len(piece), pieces[-1]
                if not failed[end]:
                    fits = known((before, piece)) if before else True
                    if fits or (fits is None and self._fit(before, piece)):
                        pieces.append(piece)
                        if end == len(text):
                            return pieces[1:]
                        at, piece = end, longest[end]
                        continue
            piece = self.shorter[piece]

    def encode_stretch(self, text: str) -> list[int]:
        """The ids of a stretch of text, with ``SPACE`` for spaces. Unknown characters become bytes."""
        if self.id.keys() >= set(text):
            return [self.id[p] for p in self._known_pieces(text)]
        ids: list[int] = []
        for known, part in groupby(text, self.id.__contains__):
            run = "".join(part)
            ids += [self.id[p] for p in self._known_pieces(run)] if known else [self.bytes[b] for b in run.encode()]
        return ids

    def split(self, text: str) -> list[str]:
        """Stretches of a text that no piece reaches over, after the space that models put first."""
        return self.stretches.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, text: str) -> list[int]:
        """The ids of a text and the end id."""
        return [i for s in self.split(text) for i in self.encode_stretch(s)] + [self.end]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the end id and the space put first leave nothing."""
        return b"".join(self.text.get(i, b"") for i in ids).decode(errors="replace").removeprefix(" ")


class StretchMemory(dict):
    """Stretches of text, to the number of their ids, the ids and their decoded text.

    When half of what may be kept is new, the older half is forgotten, so frequent stretches stay.
    """

    def __init__(self, codec: PieceCodec, most_kept: int = 600_000):
        super().__init__()
        self.codec, self.half = codec, most_kept // 2
        self.older: dict[str, tuple[int, str, str]] = {}

    def __missing__(self, stretch: str) -> tuple[int, str, str]:
        found = self.older.get(stretch)
        if found is None:
            ids = self.codec.encode_stretch(stretch)
            found = len(ids), " ".join(map(str, ids)), b"".join(map(self.codec.text.__getitem__, ids)).decode()
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        if len(stretch) <= 32:
            self[stretch] = found
        return found


_memories: dict[str, StretchMemory] = {}


def stretch_memory(path: str) -> StretchMemory:
    """This process's codec and memory for a model file, loaded once."""
    if path not in _memories:
        _memories[path] = StretchMemory(PieceCodec(path))
    return _memories[path]


def encode_and_decode(df: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``ids`` (decimal, with a space between them) and ``decoded`` to each row.

    The end id closes every text and counts. A null or empty text has only the end id and decodes to an
    empty text. Texts of any length are encoded whole, repeated rows each for themselves. Input
    columns named like an added one are replaced.
    """

    def compute() -> Callable[[pa.RecordBatch], list]:
        memory = stretch_memory(model)
        split, end = memory.codec.split, str(memory.codec.end)

        def step(batch: pa.RecordBatch) -> list:
            counts, ids, decoded = [], [], []
            for t in batch.column(text).to_pylist():
                found = list(map(memory.__getitem__, split(t or "")))
                counts.append(1 + sum([x[0] for x in found]))
                ids.append(" ".join([*[x[1] for x in found], end]))
                decoded.append("".join([x[2] for x in found]).removeprefix(" "))
            return [counts, ids, decoded]

        return step

    return with_computed(df, "n_tokens long, ids string, decoded string", compute)
