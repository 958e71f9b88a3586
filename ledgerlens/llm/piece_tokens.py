"""SentencePiece byte-pair tokens from a table of prefixes.

The tokens of every prefix of a text end in one token that is determined by the prefix
alone. An automaton over all pieces lists those that end at each character; the last token
is the one that fits what precedes it, that is, the last token of the prefix before the
piece. Two tokens fit if merging their joint characters gives just these two. With the table
filled from left to right, the text's tokens are read off backwards. The time grows with the
text's length, however long it is without a space.

Merges never cross places where no piece holds the two characters side by side. Texts are cut
there, and the ids of short parts are remembered, since most words return.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.rows import unpacked
from ledgerlens.llm.sequences import text_of

SPACE = "▁"  # stands for a space in pieces
#: Parts whose ids a task remembers, and the longest such part.
REMEMBERED, LONGEST = 100_000, 40
Batches = Iterator[pa.RecordBatch]


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text", round_trip: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the text's token ids without begin or end marks.

    With ``round_trip`` also ``decoded``, what :func:`decode_ids` makes of the ids. Both come
    from one pass, so a task needs one Python worker instead of two.

    ``model`` is the content of a SentencePiece model file of the BPE kind with byte
    fallback and no text normalisation. A null or empty text has no ids. Columns named
    like a result are replaced.
    """
    steps = {"ids": (T.ArrayType(T.IntegerType()), _encoded(text_col))}
    if round_trip:
        steps["decoded"] = T.StringType(), lambda pieces, part, ids: _decoded(pieces, ids)
    return _mapped(docs, model, steps)


def decode_ids(docs: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``decoded``, the text that the ids stand for (null or no ids: empty)."""
    return _mapped(docs, model, {"decoded": (T.StringType(), lambda pieces, part: _decoded(pieces, text_of(part, ids_col)))})


def _mapped(docs: DataFrame, model: bytes, steps: dict[str, tuple[T.DataType, Callable]]) -> DataFrame:
    """``docs`` with a column for each step, which is given the results of the steps before it."""
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Batches) -> Batches:
        pieces = Pieces.of(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found: list[pa.Array] = []
                for _, step in steps.values():
                    found.append(step(pieces, part, *found))
                yield pa.RecordBatch.from_arrays([part.column("row"), *found], ["row", *steps])
        pieces.known, pieces.older = {}, {}  # Spark keeps the worker, next to those of later stages

    results = [T.StructField(name, kind) for name, (kind, _) in steps.items()]
    return unpacked(rows.mapInArrow(run, T.StructType([rows.schema["row"], *results])), *steps)


def _encoded(text: str) -> Callable:
    def each(pieces: Pieces, batch: pa.RecordBatch) -> pa.Array:
        ids = [pieces.encode(t) for t in text_of(batch, text).to_pylist()]
        offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return each


def _decoded(pieces: Pieces, ids: pa.Array) -> pa.Array:
    lengths = np.nan_to_num(ids.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    ends = np.cumsum(lengths)
    flat = ids.flatten().to_numpy()
    return pa.array([pieces.decode(flat[b - n : b]) for b, n in zip(ends.tolist(), lengths.tolist())], pa.string())


class Pieces:
    """The pieces of one model: encoding of strings and decoding of ids."""

    _read: dict[bytes, Pieces] = {}

    @classmethod
    def of(cls, model: bytes) -> Pieces:
        """Read the model once for all tasks of a worker."""
        if model not in cls._read:
            cls._read = {model: cls(model)}
        return cls._read[model]

    def __init__(self, model: bytes):
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto.FromString(model)
        kinds, normal = proto.SentencePiece, proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback:
            raise ValueError("the model must be of the BPE kind with byte fallback")
        if normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.escape_whitespaces:
            raise ValueError("the model must not normalise texts")
        if {p.type for p in proto.pieces} - {kinds.NORMAL, kinds.UNKNOWN, kinds.CONTROL, kinds.BYTE}:
            raise ValueError("the model must not have pieces set by users")
        self.lead = SPACE if normal.add_dummy_prefix else ""
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self.byte_ids = [0] * 256
        texts = []
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                texts.append(bytes([int(p.piece[3:5], 16)]))
            else:
                texts.append({kinds.CONTROL: "", kinds.UNKNOWN: proto.trainer_spec.unk_surface}.get(p.type, p.piece.replace(SPACE, " ")).encode())
        self.is_byte = np.array([p.type == kinds.BYTE for p in proto.pieces])
        self.texts = np.array(texts, object)
        self.pieces = [p.piece for p in proto.pieces]
        self.automaton = ahocorasick.Automaton()
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.NORMAL:  # with the piece: which tokens it can follow, as far as asked
                self.automaton.add_word(p.piece, (len(p.piece), i, {}))
        self.automaton.make_automaton()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Line ends stand alone if no piece joins them, and marks such as commas begin a part after a
        # letter if no piece joins these. A space mark only follows space marks in pieces.
        longer = [p for p in self.scores if len(p) > 1]
        alone = "".join(c for c in "\n\r\t" if not any(c in p for p in longer))
        marks = "".join(c for c in ",.;:!?|" if not any(re.search(rf"[^\W\d_]\{c}", p) for p in longer))
        spaced = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in longer)
        whole = r"(?s:.+)"
        if alone and marks and not spaced:
            whole = rf"{SPACE}*[^\W\d_]+(?=[{marks}])|[{alone}]|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+"
        self.parts = re.compile(whole).findall

    def merge(self, text: str) -> list[str]:
        """Merge characters by the pieces' scores, the plain way; for short texts."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def fit(self, before: int | None, piece: str) -> bool:
        """Whether the piece can follow a token (None: whether it can be a token at all)."""
        first = [] if before is None else [self.pieces[before]]
        return self.merge("".join(first) + piece) == [*first, piece]

    def encode_part(self, part: str) -> bytes:
        # By prefix length: the prefix's last token. None stands for no text and for a character
        # without a piece, which no merge involves.
        last: list[int | None] = [None] * (len(part) + 1)
        for end, (size, token, fits) in self.automaton.iter(part):
            if last[end + 1] is None:
                before = last[end + 1 - size]
                fit = fits.get(before)
                if fit is None:
                    fit = fits[before] = self.fit(before, self.pieces[token])
                if fit:
                    last[end + 1] = token
        out, at = [], len(part)
        while at:
            token = last[at]
            if token is None:
                out += [self.byte_ids[b] for b in reversed(part[at - 1].encode())]
                at -= 1
            else:
                out.append(token)
                at -= len(self.pieces[token])
        return array("i", out[::-1]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The text's ids as 32-bit integers."""
        if not text:
            return b""
        known, older, out = self.known, self.older, []
        for part in self.parts(self.lead + text.replace(" ", SPACE)):
            ids = known.get(part)
            if ids is None:
                ids = older.get(part) or self.encode_part(part)
                if len(part) <= LONGEST:
                    known[part] = ids
            out.append(ids)
        if len(known) >= REMEMBERED:  # parts that return soon are taken over from the older ones
            self.known, self.older = {}, known
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """Bytes that form no character become replacement characters, one each."""
        text = b"".join(self.texts[ids].tolist())
        if self.lead and text[:1] == b" " and not self.is_byte[ids[0]]:
            text = text[1:]
        try:
            return text.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "�", text.decode("utf-8", "surrogateescape"))
