"""Audits of filters and sources against plain counting, and word tokens against the library."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.filter_audit import audit_filters
from ledgerlens.llm.source_divergence import audit_sources
from ledgerlens.llm.word_tokens import decode_words, encode_words

DOCS = "doc_id long, text string, lang string, source string, part string"


def made_up_documents(rng):
    """Texts made up to pass or fail each filter, with copies, nulls and odd names."""
    words = ["the", "Of", "ändern", "ÄNDERN", "x", "日本", "zoo", *(f"w{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(12))]
    texts = [None, "", " \t\n", "A" * 300, "#", "Ünï ÜNÏ a1b2", "x " * 5000]
    texts += [" ".join(rng.choices(words, k=rng.choice([5, 90, 130]))) + rng.choice(["", " | a", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 5]) for _ in range(60)]
    return [(i, rng.choice(texts), rng.choice(["en", "en", "en", "de", "", None]), rng.choice(["a", "b", "é", "z", None, ""]), "taken") for i in range(300)]


def test_filter_counts_of_all_orders(spark):
    rng = random.Random(5)
    docs = made_up_documents(rng)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 320, 2)]
    found = audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    seen, parts, by_id = set(), defaultdict(list), {i: labels_ for i, *labels_ in labels}
    for i, text, lang, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text), "E": text in seen,
        }
        seen.add(text)
        quality, toxic = by_id.get(i, (0, 0))
        parts[lang or ""].append(({f for f, fails in tests.items() if fails}, quality == 1, toxic == 1))
    want = {}
    for part, own in parts.items():
        by_filter = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                by_filter[f] += len(gone)
                fails = sum(f in d[0] for d in own)
                want[part, "".join(order), step] = [len(left), len(gone), fails - len(gone), sum(d[0] == {f} for d in own), sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(by_filter[order[step - 1]])
    assert {tuple(r[:3]): list(r[3:]) for r in found.collect()} == want


def test_source_divergences(spark):
    docs = made_up_documents(random.Random(6)) + [(300, "alone", "fr", "a", ""), (301, None, "fr", "b", "")]
    found = audit_sources(spark.createDataFrame(docs, DOCS), top_terms=20)
    used, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or ""].add(source or "")
        used[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    want = []
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= 3]
        whole = sum((used[lang, s] for s in sources), Counter())

        def shares(uses):
            return {t: 1 + 10**9 * (uses[t] + 1) // (sum(uses[k] for k in kept) + len(kept)) for t in kept}

        p, q = {s: shares(used[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if used[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:20])):
                want += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_audits_of_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert audit_filters(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()
    assert audit_sources(none).isEmpty()


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_word_tokens_equal_those_of_the_library(spark, tokenizer):
    rng = random.Random(7)
    signs = "aaaabbbc  \t\n\x1c\x85  .,'sStTlLdDvVrReEmM019éÉÑñ́̀ßΣς中文İ�👍½²ǅﬁ՘Ɤ͸"
    texts = [None, "", " ", "a" * 5000, "aaab" * 500, "It's <|endoftext|>x<|startoftext|> DON'T", "<|ENDOFTEXT|>", *("".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(800))]
    docs = spark.createDataFrame([(i, t, "taken") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    library = Tokenizer.from_str(tokenizer)
    for result in (decode_words(encode_words(docs, tokenizer), tokenizer), encode_words(docs, tokenizer, round_trip=True)):
        rows = result.collect()
        assert len(rows) == len(texts)
        for row in rows:
            want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
            assert row.ids == want and row.decoded == library.decode(want, skip_special_tokens=False)
    assert encode_words(docs.limit(0), tokenizer, round_trip=True).isEmpty()
