"""The language of every word, and of the text, by a linear-chain conditional random field.

Each word is scored for each language by its affixes, its character n-grams and a lexicon of
words that are frequent in one language. Learned transitions say how readily a text switches
from one language to another, and forward-backward turns both into a probability for every
word. A short or foreign word is thus judged by its neighbours, and a text that mixes languages
keeps its parts apart.

Labels are known for whole texts only. Training sequences are therefore made of stretches of
different texts, joined so that languages switch inside a sequence; each word carries the
language of the text it came from.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.rows import unpacked
from ledgerlens.llm.sequences import BYTE_BASE, RollingHash, text_of

UNKNOWN = "und"
#: Labelled texts that the model learns from for each language, and words of each, at most.
TEXTS, WORDS = 400, 150
#: The hashed feature weights have two to the power of this places.
PLACE_BITS = 18
#: Words that are remembered with their scores in a worker.
REMEMBERED = 100_000
Batches = Iterator[pa.RecordBatch]
find_words = regex.compile(r"\p{L}+").findall


def word_features(words: list[str], lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all words' features, word by word, and where each word's begin and end.

    Features are the runs of one to four bytes of the marked word in lower case, its first and
    last two to five bytes, and the whole word if its hash is in the lexicon.
    """
    data = np.frombuffer(("\x02" + "\x03\x02".join(words) + "\x03").lower().encode("utf-8", "replace"), np.uint8)
    starts, ends = np.flatnonzero(data == 2), np.flatnonzero(data == 3) + 1
    hashes = RollingHash(data, BYTE_BASE)
    at, word = np.arange(len(data)), np.repeat(np.arange(len(words)), ends - starts)
    found = []
    for n in (1, 2, 3, 4):
        inside = at + n <= ends[word]
        found.append((word[inside], hashes.of(at[inside], at[inside] + n)))
    every = np.arange(len(words))
    for n in (3, 4, 5, 6):  # with the mark
        found.append((every, hashes.of(starts, np.minimum(starts + n, ends)) ^ np.uint64(n << 48)))
        found.append((every, hashes.of(np.maximum(ends - n, starts), ends) ^ np.uint64(n << 54)))
    whole = hashes.of(starts, ends)
    listed = np.isin(whole, lexicon)
    found.append((every[listed], whole[listed] ^ np.uint64(1 << 60)))
    owner = np.concatenate([w for w, _ in found])
    order = owner.argsort(kind="stable")
    places = (np.concatenate([h for _, h in found])[order] >> np.uint64(64 - PLACE_BITS)).astype(np.int64)
    return places, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(words)))])


class LanguageModel:
    """Languages, a lexicon, feature weights, and scores of starts and switches."""

    def __init__(self, languages: list[str], lexicon: np.ndarray, weights: np.ndarray, start: np.ndarray, switch: np.ndarray):
        self.languages, self.lexicon, self.weights, self.start, self.switch = languages, lexicon, weights, start, switch
        self.known: dict[str, int] = {}
        self.scores = np.zeros((REMEMBERED, len(languages)), np.float32)

    def __reduce__(self):
        return LanguageModel, (self.languages, self.lexicon, self.weights, self.start, self.switch)

    def rows_of(self, words: list[str]) -> np.ndarray:
        """Where the words' scores are in ``scores``; makes room for new ones between texts."""
        known = self.known
        new = [w for w in dict.fromkeys(words) if w not in known]
        if len(known) + len(new) > len(self.scores):
            known.clear()
            new = list(dict.fromkeys(words))
            if len(new) > len(self.scores):
                self.scores = np.zeros((len(new), len(self.languages)), np.float32)
        if new:
            first = len(known)
            for at in range(0, len(new), 20_000):
                part = new[at : at + 20_000]
                places, ends = word_features(part, self.lexicon)
                self.scores[first + at : first + at + len(part)] = np.add.reduceat(self.weights[places], ends[:-1], axis=0)
            known.update(zip(new, range(first, first + len(new))))
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def shares(self, texts: list[str]) -> np.ndarray:
        """The mean probability of each language over each text's words (no words: zeros)."""
        out = np.zeros((len(texts), len(self.languages)))
        words, some, lengths = [], [], []
        for i, text in enumerate(texts):
            own = find_words(text)
            if own:
                words += own
                some.append(i)
                lengths.append(len(own))
            if some and (len(words) > 60_000 or i == len(texts) - 1):
                first = np.cumsum([0, *lengths[:-1]])
                found = marginals(self.scores[self.rows_of(words)].astype(np.float64), first, self.start, self.switch)
                out[some] = np.add.reduceat(found, first, axis=0) / np.array(lengths)[:, None]
                words, some, lengths = [], [], []
        return out


def marginals(emissions: np.ndarray, first: np.ndarray, start: np.ndarray, switch: np.ndarray) -> np.ndarray:
    """Forward-backward over sequences that lie one after another: each place's label probabilities.

    A sequence starts at each place of ``first``; there the chain forgets what was before. The
    joint chain is cut into blocks. All blocks first advance side by side with a matrix each,
    which gives the state that each one is entered with, and then again with these states. A
    long text thus takes as many steps as a block has places. All is rescaled as it goes.
    """
    size, n = emissions.shape
    length = int(np.ceil(np.sqrt(size)))
    blocks = -(-size // length)
    likely = np.ones((blocks * length, n))
    likely[:size] = np.maximum(np.exp(emissions - emissions.max(1, keepdims=True)), 1e-12)
    likely = likely.reshape(blocks, length, n)
    fresh = np.append(first, np.arange(size, blocks * length))  # nothing comes back from the padding
    order = np.argsort(fresh % length, kind="stable")
    cuts = np.searchsorted((fresh % length)[order], np.arange(length + 1))
    fresh = (fresh // length)[order]
    begin, step = np.exp(start - start.max()), np.exp(switch - switch.max())

    # States are blocks x rows x labels. A scale is kept by dividing at every eighth place only.
    def moved(state: np.ndarray, by: np.ndarray) -> np.ndarray:
        return (state.reshape(-1, n) @ by).reshape(state.shape)

    def scaled(state: np.ndarray, t: int) -> np.ndarray:
        return state / state.max(axis=(1, 2), keepdims=True) if t % 8 == 0 else state

    def forth(state: np.ndarray, t: int) -> np.ndarray:
        new, starting = moved(state, step), fresh[cuts[t] : cuts[t + 1]]
        if len(starting):
            new[starting] = state[starting].sum(2, keepdims=True) * begin
        new *= likely[:, t, None, :]
        return scaled(new, t)

    def back(state: np.ndarray, t: int) -> np.ndarray:
        state = state * likely[:, t, None, :]
        new, starting = moved(state, step.T), fresh[cuts[t] : cuts[t + 1]]
        if len(starting):
            new[starting] = (state[starting] @ begin)[:, :, None]
        return scaled(new, t)

    def entered(matrices: np.ndarray) -> np.ndarray:
        state, out = np.full(n, 1 / n), []
        for m in matrices:
            out.append(state)
            state = state @ m
            state = state / state.sum()
        return np.array(out)[:, None, :]

    ahead = behind = np.repeat(np.eye(n)[None], blocks, axis=0)
    for t in range(length):
        ahead, behind = forth(ahead, t), back(behind, length - 1 - t)
    forward, backward = np.empty_like(likely), np.empty_like(likely)
    state, later = entered(ahead), entered(behind[::-1])[::-1]
    for t in range(length):
        state = forth(state, t)
        forward[:, t] = state[:, 0]
        backward[:, length - 1 - t] = later[:, 0]
        later = back(later, length - 1 - t)
    both = (forward * backward).reshape(-1, n)[:size]
    return both / both.sum(1, keepdims=True)


def train_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", texts: int = TEXTS, words: int = WORDS, rounds: int = 4
) -> LanguageModel:
    """Learn from up to ``texts`` labelled texts of each language, chosen by a hash of the text.

    Texts without a label or a letter are left out. Without any labelled text the model knows
    no language and calls every text unknown.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null and text rlike '\\\\p{L}'")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros(0, np.uint64), np.zeros((1 << PLACE_BITS, 0), np.float32), np.zeros(0), np.zeros((0, 0)))
    share = F.lit(None).cast("double")
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, 1.5 * texts / n)).otherwise(share)
    # The sample reaches the driver as the words in the middle of each text, which bounds its size.
    middle = F.expr(f"substring(text, greatest(1, int(length(text) / 2) - {words * 5}), {words * 10})")
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003).select("lang", middle.alias("text"))
    sample: dict[str, list[list[str]]] = {lang: [] for lang in languages}
    for row in drawn.toLocalIterator():
        own = find_words(row["text"])[:words]
        if own and len(sample[row["lang"]]) < texts:
            sample[row["lang"]].append(own)
    return fit(languages, sample, rounds)


def fit(languages: list[str], sample: dict[str, list[list[str]]], rounds: int) -> LanguageModel:
    """Maximise the likelihood of switching sequences by stochastic gradient steps."""
    seen = {lang: Counter(w.lower() for own in sample[lang] for w in own) for lang in languages}
    total = sum(seen.values(), Counter())
    listed = [w for w, n in total.items() if n >= 5 and max(c[w] for c in seen.values()) >= 0.8 * n]
    data = "".join(f"\x02{w}\x03" for w in listed).encode()
    marks = np.frombuffer(data, np.uint8)
    lexicon = RollingHash(marks, BYTE_BASE).of(np.flatnonzero(marks == 2), np.flatnonzero(marks == 3) + 1)
    rng = np.random.default_rng(11)
    pieces = []  # stretches of one language
    for k, lang in enumerate(languages):
        for own in sample[lang]:
            cuts = [0, *np.cumsum(rng.integers(5, 40, len(own)))]
            pieces += [(k, own[a:b]) for a, b in zip(cuts, cuts[1:]) if own[a:b]]
    n = len(languages)
    weights, squares = np.zeros((1 << PLACE_BITS, n), np.float32), np.full((1 << PLACE_BITS, n), 1e-2, np.float32)
    start, switch = np.zeros(n), np.zeros((n, n))
    for epoch in range(rounds):
        rate = 0.2 / (1 + epoch)
        order = rng.permutation(len(pieces))
        for at in range(0, len(order), 64):  # sequences of four stretches each
            batch = [pieces[i] for i in order[at : at + 64]]
            lengths = np.array([len(own) for _, own in batch])
            labels = np.repeat([k for k, _ in batch], lengths)
            first = (np.cumsum(lengths) - lengths)[::4]
            places, ends = word_features([w for _, own in batch for w in own], lexicon)
            found = marginals(np.add.reduceat(weights[places], ends[:-1], axis=0).astype(np.float64), first, start, switch)
            slope = np.eye(n)[labels] - found
            # Expected switches follow from the probabilities on both sides of each.
            inner = np.ones(len(labels), bool)
            inner[first] = False
            here = np.flatnonzero(inner)
            pair = found[here - 1, :, None] * np.exp(switch) * found[here, None, :]
            pair /= pair.sum((1, 2), keepdims=True)
            observed = np.zeros((n, n))
            np.add.at(observed, (labels[here - 1], labels[here]), 1)
            switch += rate * (20 * (observed - pair.sum(0)) / len(labels) - 1e-3 * switch)
            start += rate * slope[first].mean(0)
            touched, where = np.unique(places, return_inverse=True)
            total_slope = np.zeros((len(touched), n), np.float32)
            np.add.at(total_slope, where, np.repeat(slope, np.diff(ends), axis=0).astype(np.float32))
            squares[touched] += total_slope**2
            weights[touched] += rate * total_slope / np.sqrt(squares[touched])
    return LanguageModel(languages, lexicon, weights, start, switch)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, judged by the whole text and nothing else.

    The score is the language's mean probability over all words, from 0 to 1. A text that is
    null or has no letter is ``und`` with score 0. Columns named like a result are replaced.
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([rows.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])
    return unpacked(rows.mapInArrow(_judged(shared, text_col), schema), "lang_pred", "lang_score")


def _judged(shared, text: str) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                texts = [t or "" for t in text_of(part, text).to_pylist()]
                shares = model.shares(texts) if model.languages else np.zeros((len(texts), 1))
                best = np.where(shares.max(1) > 0, shares.argmax(1), len(model.languages))
                scores = np.clip(shares.max(1), 0, 1)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(names[best].tolist(), pa.string()), pa.array(scores)], ["row", "lang_pred", "lang_score"])
        model.known.clear()  # Spark keeps the worker, next to those of later stages

    return run
