"""Byte-pair tokens of lower-case words, from an index of pair occurrences.

A word's characters are joined pair by pair, the pair of the lowest rank first. Instead of
searching each word for its next pair, the distinct words of a slice of the partition are laid
out side by side, and an index maps every pair's rank to all positions where it occurs. Ranks
are then applied once each, in ascending order, to all their positions together. A merge only
creates pairs of higher ranks, so the positions of these are added to lists that are still to
come.

Words end where a tokenizer of this kind ends them: white space is dropped, and the decoded text
has a space between any two tokens.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ledgerlens.llm.rows import unpacked
from ledgerlens.llm.sequences import slices, text_of

#: Bytes of text whose new words are indexed together, and chunks that a task remembers.
SLICE_BYTES, REMEMBERED = 4_000_000, 400_000
#: The longest chunk that is remembered.
LONGEST = 40
# White space is the Unicode property, as tokenizers have it. ``str.split`` has four more controls.
_SPACES, _CONTROLS = regex.compile(r"\s+"), re.compile("[\x1c-\x1f]")
Batches = Iterator[pa.RecordBatch]


def encode_words(docs: DataFrame, tokenizer: str, text_col: str = "text", round_trip: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the text's token ids without marks for its begin or end.

    With ``round_trip`` also ``decoded``, what :func:`decode_words` makes of the ids.

    ``tokenizer`` is the content of a tokenizer file whose model is BPE with a suffix for word
    ends. Special tokens that a text spells out are taken as such. A null or empty text has no
    ids. Columns named like a result are replaced.
    """
    results = [T.StructField("ids", T.ArrayType(T.IntegerType()))]
    if round_trip:
        results.append(T.StructField("decoded", T.StringType()))

    def run(words: WordPieces, batches: Batches) -> Batches:
        for part, _, _ in slices(batches, text_col, SLICE_BYTES):
            ids = words.encode(text_of(part, text_col).to_pylist())
            offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            flat = np.frombuffer(b"".join(ids), np.int32)
            found = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))]
            if round_trip:
                found.append(words.decode(flat, offsets))
            yield pa.RecordBatch.from_arrays([part.column("row"), *found], ["row", *(r.name for r in results)])
        words.known, words.older = {}, {}  # Spark keeps the worker, next to those of later stages

    return _mapped(docs, tokenizer, results, run)


def decode_words(docs: DataFrame, tokenizer: str, ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``decoded``, the text that the ids stand for (null or no ids: empty)."""

    def run(words: WordPieces, batches: Batches) -> Batches:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = text_of(part, ids_col)
                lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                decoded = words.decode(ids.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths)]))
                yield pa.RecordBatch.from_arrays([part.column("row"), decoded], ["row", "decoded"])

    return _mapped(docs, tokenizer, [T.StructField("decoded", T.StringType())], run)


def _mapped(docs: DataFrame, tokenizer: str, results: list[T.StructField], run: Callable[[WordPieces, Batches], Batches]) -> DataFrame:
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    out = rows.mapInArrow(lambda batches: run(WordPieces.of(shared.value), batches), T.StructType([rows.schema["row"], *results]))
    return unpacked(out, *(r.name for r in results))


class WordPieces:
    """The tokens of one tokenizer file: encoding of texts and decoding of ids."""

    _read: dict[str, WordPieces] = {}

    @classmethod
    def of(cls, tokenizer: str) -> WordPieces:
        """Read the file once for all tasks of a worker."""
        if tokenizer not in cls._read:
            cls._read = {tokenizer: cls(tokenizer)}
        return cls._read[tokenizer]

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model, special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.suffix, self.vocab = model["end_of_word_suffix"], model["vocab"]
        if model["type"] != "BPE" or not self.suffix or model["continuing_subword_prefix"] or spec["decoder"]:
            raise ValueError("the tokenizer must be of the BPE kind with a suffix for word ends and no decoder")
        # Only the rules for letter case and word limits are the library's; they are tables of characters.
        rules = Tokenizer.from_str(tokenizer)
        self.normal, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        if [w for w, _ in self.split(self.normal("a \t b\n" + ascii_lowercase))] != ["a", "b", ascii_lowercase]:
            raise ValueError("the tokenizer must drop white space and keep letters together")
        if any(a != b and a in b or a.split() != [a] for a in special for b in special):
            raise ValueError("special tokens must not hold each other or white space")
        self.special = {t: array("i", [i]).tobytes() for t, i in special.items()}
        # By rank: the two tokens and what they become. By token: the ranks of its pairs, from their other token.
        self.merges: list[tuple[int, int, int]] = []
        self.followed: list[dict[int, int]] = [{} for _ in self.vocab]
        self.preceded: list[dict[int, int]] = [{} for _ in self.vocab]
        latest: dict[int, int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, token = self.vocab[left], self.vocab[right], self.vocab[left + right]
            if b in self.followed[a]:
                raise ValueError("a pair must have one rank")
            self.merges.append((a, b, token))
            self.followed[a][b] = self.preceded[b][a] = latest[token] = rank
        if any(max(latest.get(a, -1), latest.get(b, -1)) > rank for rank, (a, b, _) in enumerate(self.merges)):
            raise ValueError("a pair must rank after the merges that make its tokens")
        pairs = np.array([(a << 32) + b for a, b, _ in self.merges])
        self.by_pair = np.argsort(pairs)
        self.pairs = pairs[self.by_pair]
        # The tokens of single characters, inside a word and at its end.
        self.inner, self.last = np.full((2, 1 + max(ord(c) for c in self.vocab if len(c) == 1)), -1)
        for c in self.vocab:
            if len(c) == 1:
                self.inner[ord(c)], self.last[ord(c)] = self.vocab[c], self.vocab[c + self.suffix]
        texts = {**{i: t for t, i in self.vocab.items()}, **{i: t for t, i in special.items()}}
        self.texts = np.array([texts.get(i) for i in range(max(texts) + 1)], object)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as 32-bit integers."""
        chunks = [self.chunks(t) if t else [] for t in texts]
        known, older = self.known, self.older
        missing = list(set().union(*chunks).difference(known))
        new = [c for c in missing if c not in older]
        known.update((c, older[c]) for c in missing if c in older)
        known.update(zip(new, self.encode_chunks(new)))
        out = [b"".join([known[c] for c in own]) for own in chunks]
        for c in missing:
            if len(c) > LONGEST:
                del known[c]
        if len(known) >= REMEMBERED:  # chunks that return soon are taken over from the older ones
            self.known, self.older = {}, known
        return out

    def chunks(self, text: str) -> list[str]:
        """The text's special tokens, and what stands between these and white space."""
        for token in self.special:
            text = text.replace(token, f" {token} ")
        return _SPACES.split(text) if _CONTROLS.search(text) else text.split()

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of such chunks, whose words are indexed together."""
        normal = self.normal("\n".join(chunks)).split(" ")  # white space is what no chunk holds
        split = [[c] if c in self.special else [n] if n.isascii() and n.isalpha() else [w for w, _ in self.split(n)] for c, n in zip(chunks, normal)]
        words = list(set().union(*split).difference(self.special))
        ids = dict(zip(words, self.encode_distinct(words))) | self.special
        return [ids[own[0]] if len(own) == 1 else b"".join([ids[w] for w in own]) for own in split]

    def encode_distinct(self, words: list[str]) -> list[bytes]:
        """The ids of words, by applying each pair's rank to all places where the pair occurs."""
        if not words:
            return []
        letters = np.frombuffer("".join(f"\n{w}" for w in words).encode("utf-32-le") + b"\n\0\0\0", np.uint32)
        breaks = np.flatnonzero(letters == 10)
        first = self.inner[letters]
        first[breaks[1:] - 1] = self.last[letters[breaks[1:] - 1]]
        first[breaks] = -1  # no pair has this token

        pairs = (first[:-1] << 32) + first[1:]
        found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        starts = np.flatnonzero(self.pairs[found] == pairs)
        ranks = self.by_pair[found[starts]]
        starts = starts[np.argsort(ranks, kind="stable")]
        bounds = np.cumsum(np.bincount(ranks, minlength=len(self.merges)))
        places = [own.tolist() for own in np.split(starts, bounds[:-1])]

        tokens, after, before = first.tolist(), list(range(1, len(first) + 1)), list(range(-1, len(first) - 1))
        for rank, (left, right, token) in enumerate(self.merges):
            if not places[rank]:
                continue
            followed, preceded = self.followed[token].get, self.preceded[token].get
            # Of overlapping pairs, the first is joined.
            for at in sorted(places[rank]) if left == right else places[rank]:
                other = after[at]
                if tokens[at] != left or tokens[other] != right:
                    continue  # an earlier merge took one of the two
                following, preceding = after[other], before[at]
                tokens[at], tokens[other] = token, -2
                after[at], before[following] = following, at
                created = preceded(tokens[preceding])
                if created is not None:
                    places[created].append(preceding)
                created = followed(tokens[following])
                if created is not None:
                    places[created].append(at)
            places[rank] = []
        merged = np.array(tokens, np.int32)
        solid = merged >= 0
        ends = np.cumsum(solid)[breaks] * 4
        data = merged[solid].tobytes()
        return [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts of lists of ids that lie one after another."""
        texts = self.texts[ids].tolist()
        return pa.array([" ".join(texts[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.string())
