"""Repeated passages, repeated strings and near copies against brute force over small texts
that the tests make up, with nulls, empty and long texts, ties and repeated rows."""

import os
import random
from collections import Counter

import pytest
import xxhash

from ledgerlens.llm import suffix_dedup
from ledgerlens.llm.simhash_dedup import fingerprint_links, near_duplicate_groups, within_distance
from ledgerlens.llm.substring_dedup import remove_earlier_passages
from ledgerlens.llm.suffix_dedup import remove_repeated_strings
from ledgerlens.llm.suffix_runs import front_coded, merged

SCHEMA = "doc_id long, text string, seed string, row_id int, found string"


def made_up_texts(seed: int, n: int = 60) -> list[str | None]:
    """Random words with shared passages, small edits, copies and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(80)]
    shared = [" ".join(rng.choices(words, k=rng.randint(15, 150))) for _ in range(5)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "a b " * 400, "x" * 1500]
    for _ in range(n):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 60)))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            at = rng.randint(0, len(passage))
            parts.append(passage if rng.random() < 0.5 else passage[:at] + rng.choice(words) + passage[at + 1 :])
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    return texts + texts[3:9] * 2


def frame(spark, texts, parts=3):
    rows = [(i, t, "x", None, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def earlier_by_hand(texts, width):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for s in range(len(words) - width + 1):
            key = tuple(words[s : s + width])
            if key in seen:
                gone[s : s + width] = [True] * width
            seen.add(key)
        out[i] = len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()
    return out


@pytest.mark.parametrize("width,seed_words", [(20, 5), (6, 2)])
def test_earlier_passages_match_brute_force(spark, width, seed_words):
    texts = made_up_texts(width)
    got = remove_earlier_passages(frame(spark, texts), least_words=width, seed_words=seed_words).collect()
    want = earlier_by_hand(texts, width)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want
    assert sum(x[1] for x in want.values()) > 100
    for r in got:
        assert sum(x.end - x.start for x in r.repeats) == r.n_removed


def strings_by_hand(texts, width):
    data = [(t or "").encode() for t in texts]
    count = Counter(b[s : s + width] for b in data for s in range(len(b) - width + 1))
    out = {}
    for i, b in enumerate(data):
        gone = [False] * len(b)
        for s in range(len(b) - width + 1):
            if count[b[s : s + width]] > 1:
                gone[s : s + width] = [True] * width
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out[i] = len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)
    return out


@pytest.mark.parametrize("width,seed_bytes,merge_size", [(400, 200, 2000), (50, 20, 2000), (50, 20, 3)])
def test_repeated_strings_match_brute_force(spark, monkeypatch, width, seed_bytes, merge_size):
    monkeypatch.setattr(suffix_dedup, "MERGE_SIZE", merge_size)
    texts = made_up_texts(width + merge_size)
    got = remove_repeated_strings(frame(spark, texts), least_bytes=width, seed_bytes=seed_bytes).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == strings_by_hand(texts, width)


def test_merges_send_few_rows_for_a_passage_with_many_surroundings(spark, monkeypatch, tmp_path):
    merge = suffix_dedup._merge

    def counted(*options):
        run = merge(*options)

        def count(table):
            out = run(table)
            (tmp_path / str(table.column("merge")[0])).write_text(str(len(out)))
            return out

        return count

    monkeypatch.setattr(suffix_dedup, "MERGE_SIZE", 20)
    monkeypatch.setattr(suffix_dedup, "_merge", counted)
    rng = random.Random(5)
    letters = ["".join(rng.choices("abcdefgh", k=300)) for _ in range(161)]
    texts = [a + letters[0] + b for a, b in zip(letters[1:81], letters[81:])]  # made-up surroundings of one passage
    got = remove_repeated_strings(frame(spark, texts), least_bytes=240, seed_bytes=120).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == strings_by_hand(texts, 240)
    sent = [int(f.read_text()) for f in tmp_path.iterdir()]
    assert len(sent) > 1 and sum(sent) < 25 * len(texts)


def later_strings_by_hand(texts, width):
    """What is left if each string stays where it starts first, without divided characters."""
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for s in range(len(data) - width + 1):
            if data[s : s + width] in seen:
                gone[s : s + width] = [True] * width
            seen.add(data[s : s + width])
        kept, at = [], 0
        for c in text or "":
            size = len(c.encode())
            if not any(gone[at : at + size]):
                kept.append(c)
            at += size
        out[i] = "".join(kept)
    return out


@pytest.mark.parametrize("merge_size", [2000, 3])
def test_first_copies_and_whole_characters_can_stay(spark, monkeypatch, merge_size):
    monkeypatch.setattr(suffix_dedup, "MERGE_SIZE", merge_size)
    texts = made_up_texts(merge_size + 1) + ["�é" * 60, "x" + "�é" * 60]
    got = remove_repeated_strings(frame(spark, texts), least_bytes=50, seed_bytes=20, keep_first=True, whole_characters=True).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in got} == later_strings_by_hand(texts, 50)


def test_null_and_repeated_ids_are_documents_of_their_own(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(None, passage), (7, "start " + passage), (7, passage + " end"), (7, passage + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id is not None, r.n_removed) for r in remove_earlier_passages(docs).collect())
    assert got[0] == (False, 0)  # nulls come first, so this passage is the earliest
    assert [n for _, n in got[1:]] in ([30, 30, 31], [30, 31, 31], [30, 30, 30])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_earlier_passages(none).count() == 0
    assert remove_repeated_strings(none).count() == 0
    assert near_duplicate_groups(none).count() == 0


def test_runs_merge_in_order_and_know_their_common_prefixes():
    rng = random.Random(3)
    for _ in range(300):
        runs = [
            sorted((bytes(rng.choices(b"ab\0", k=rng.choice([0, 1, 3, 9, 200]))), b"%d" % i) for i in range(rng.randint(0, 6)))
            for _ in range(rng.randint(1, 9))
        ]
        got = list(merged([front_coded(r) for r in runs]))
        assert sorted((text, rest) for _, text, rest in got) == sorted(x for r in runs for x in r)
        last = b""
        for shared, text, _ in got:
            assert last <= text and shared == len(os.path.commonprefix([last, text]))
            last = text


def print_by_hand(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(values, linked):
    group = dict.fromkeys(values)
    for v in sorted(values):
        if group[v] is None:
            group[v], todo = v, [v]
            while todo:
                x = todo.pop()
                for y in values:
                    if group[y] is None and linked(x, y):
                        group[y] = v
                        todo.append(y)
    return group


def test_near_copies_match_brute_force(spark):
    texts = made_up_texts(5, 80)
    prints = {i: print_by_hand(t) for i, t in enumerate(texts)}
    want = components_by_hand(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = near_duplicate_groups(frame(spark, texts)).collect()
    assert {r.doc_id: (r.simhash % (1 << 64), r.component_id) for r in got} == {i: (prints[i], want[i]) for i in prints}


@pytest.mark.parametrize("distance,bucket_size", [(1, 2048), (2, 2048), (2, 3), (3, 2048)])
def test_links_connect_close_fingerprints_in_full_and_small_buckets(spark, distance, bucket_size):
    rng = random.Random(distance)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(6):
            values.add(x)
            for _ in range(rng.randint(1, 3)):
                x ^= 1 << rng.randrange(64)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]

    def close(a, b):
        return ((a ^ b) % (1 << 64)).bit_count() <= distance

    links = [tuple(r) for r in fingerprint_links(spark.createDataFrame([(v,) for v in signed], "simhash long"), distance, bucket_size).collect()]
    near = {v: {v} for v in signed}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    assert components_by_hand(signed, lambda a, b: b in near[a]) == components_by_hand(signed, close)


def test_bit_sliced_distances():
    import numpy as np

    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 63, 5000, dtype=np.uint64)
    b = a.copy()
    for _ in range(5):
        some = rng.random(len(a)) < 0.5
        b[some] ^= np.uint64(1) << rng.integers(0, 64, some.sum()).astype(np.uint64)
    for radius in (0, 1, 2, 3, 4, 7):
        assert (within_distance(a, b, radius) == (np.bitwise_count(a ^ b) <= radius)).all()
