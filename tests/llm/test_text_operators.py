"""Tokens, leaks, licenses, languages, shards, addresses and vectors: each against the library,
a brute-force version or held-out labels, over rows that the tests make up."""

import os
import random
import textwrap
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
import sentencepiece

from ledgerlens.llm import embedding_dedup
from ledgerlens.llm.decontamination import find_benchmark_items
from ledgerlens.llm.embedding_dedup import near_duplicate_vectors
from ledgerlens.llm.language_id import identify_languages, marginals, train_language_model
from ledgerlens.llm.license_scan import TEMPLATES, scan_licenses
from ledgerlens.llm.piece_tokens import decode_ids, encode_texts
from ledgerlens.llm.sharding import shard_by_size
from ledgerlens.llm.url_templates import judge_urls


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_tokens_equal_those_of_the_library(spark, model_file):
    rng = random.Random(2)
    texts = [
        None, "", " ", "  a  b ", "▁x ▁", "<s> </s> <unk> <0x41>", "héllo 😀 日本語 漢字", "a\x00b\r\n\tc", "x" * 3000, " " * 40 + "x", "0123456789" * 30,
        *("".join(rng.choices("ab the in\n er=-_.,0189 éß漢▁ ", k=rng.randint(1, 80))) for _ in range(500)),
    ]
    docs = spark.createDataFrame([(i, t, "taken") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    with open(model_file, "rb") as f:
        model = f.read()
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for result in (decode_ids(encode_texts(docs, model), model), encode_texts(docs, model, round_trip=True)):
        rows = result.collect()
        assert len(rows) == len(texts)
        for row in rows:
            want = library.encode(texts[row.doc_id] or "")
            assert row.ids == want and row.decoded == library.decode(want)


def test_leaked_items_are_found_by_containment(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    items = [" ".join(rng.choices(words, k=n)) for n in (2, 3, 5, 12, 15, 30, 57, 80)]
    docs = ["", None, items[0], " ".join(rng.choices(words, k=900))]
    for item in items:
        own = item.split()
        docs.append(" ".join([*rng.choices(words, k=300), *own, *rng.choices(words, k=50)]))
        docs.append(item.upper().replace(" ", ", "))
        docs.append(" ".join([*own[: len(own) // 2], "new", *own[len(own) // 2 :]]))
        docs.append(" ".join(own[: int(len(own) * 0.7)]))

    def shingles(text, size):
        own = (text or "").lower().replace(",", " ").split()
        return {tuple(own[i : i + size]) for i in range(len(own) - size + 1)}

    want = set()
    for (i, d), (j, q) in product(enumerate(docs), enumerate(items)):
        size = min(5, len(q.split()))  # a short item is searched as a whole, inside long documents too
        if len(shingles(d, size) & shingles(q, size)) / len(shingles(q, size)) >= 0.8:
            want.add((i, j))
    table = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id int, text string")
    found = find_benchmark_items(spark.createDataFrame([(i, d, "taken") for i, d in enumerate(docs)], "doc_id int, text string, leaks string"), table)
    assert {(r.doc_id, x.item_id) for r in found.collect() for x in r.leaks} == want
    assert len(want) > len(items)


def test_license_notices_and_their_differences(spark):
    texts = [
        "Some code.\nReleased under the MIT License.\nMore.",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 1.1.",
        "This tool is released under the well known MIT license",
        "I lost my driving license last week.",
        None,
        "",
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, licenses int")
    got = {r.doc_id: [(x.license, x.line, x.missing, x.added) for x in r.licenses] for r in scan_licenses(docs).collect()}
    assert got[0] == [("MIT", 2, [], [])]
    assert got[1] == [("Apache-2.0", 1, [], [])]
    assert got[3] == [("MIT", 1, [], ["well", "known"])]
    assert got[2] == got[4] == got[5] == got[6] == []


def test_notices_wrapped_over_lines(spark):
    header = """/* tool.c
 * Copyright (c) 2020 Some Person
 *
 * {}
 */
int x = 1;"""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights"""
    bsd = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice,
 *    this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation
 *    and/or other materials provided with the distribution.
 * 3. Neither the name of the copyright holder nor the names of its
 *    contributors may be used to endorse or promote products derived from
 *    this software without specific prior written permission."""
    gpl = """This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    texts = [*(header.format(text) for text in (mit, bsd, gpl)), "MIT License\n\nCopyright (c) 2020 Some Person"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: [(x.license, x.line) for x in r.licenses] for r in scan_licenses(docs).collect()}
    assert got == {0: [("MIT", 4)], 1: [("BSD-3-Clause", 4)], 2: [("GPL-3.0", 4)], 3: [("MIT", 1)]}


def test_whole_texts_tell_licenses_apart(spark):
    mit = TEMPLATES["MIT"][-1]
    bsd2, bsd3 = TEMPLATES["BSD-2-Clause"][-1], TEMPLATES["BSD-3-Clause"][-1]
    gnu = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; "
        "either version {} of the License, or (at your option) any later version."
    )
    wanted = {
        "MIT": mit, "BSD-2-Clause": bsd2, "BSD-3-Clause": bsd3.replace("the copyright holder nor", "Some Company nor"), "ISC": TEMPLATES["ISC"][-1],
        "Unlicense": TEMPLATES["Unlicense"][-1], "Apache-2.0": TEMPLATES["Apache-2.0"][-1],
        "GPL-2.0": gnu.format("program", "General Public License", "2"), "GPL-3.0": gnu.format("program", "General Public License", "3"),
        "LGPL-2.1": gnu.format("library", "Lesser General Public License", "2.1"), "LGPL-3.0": gnu.format("program", "Lesser General Public License", "3"),
        "AGPL-3.0": gnu.format("program", "Affero General Public License", "3"),
    }
    texts, want = [], []
    for name, text in wanted.items():
        for mark, width in (("", 70), (" * ", 60), ("# ", 75), ("// ", 10_000)):
            lines = [mark + line for line in textwrap.wrap(text, width)]
            texts.append("\n".join(["int x = 1;", mark + "Copyright (c) 2020 Some Person", mark.rstrip(), *lines, mark.rstrip(), "", "The rest of the file is here.", "int y = 2;"]))
            want.append([(name, 4)])
    texts += [f"MIT License\n\nCopyright (c) 2020 Some Person\n\n{textwrap.fill(mit, 78)}", "    GNU GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007\n\nEveryone", "We like the MIT License a lot", "Released under the Foo License."]
    want += [[("MIT", 1), ("MIT", 5)], [("GPL-3.0", 1)], [], []]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: [(x.license, x.line) for x in r.licenses] for r in scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_notices_equal_those_of_a_plain_comparison(spark):
    """Altered notices, one on a line, against the longest common subsequence with every wording."""
    rng = random.Random(11)
    words = "work holder granted terms copied given freely notice kept parts changed names used sold files shown users rights".split()
    templates = {name: (f"The {name} license says that " + " ".join(rng.sample(words, 14)) + ".",) for name in ("alpha", "beta", "gamma", *(f"kind{c}" for c in "abcdefghijklmnop"))}

    def common(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            above = row
            row = [0]
            for j, y in enumerate(b):
                row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
        return row[-1]

    texts, want = [], []
    for _ in range(60):
        lines, found = ["Nothing of interest stands here."], []
        for _ in range(rng.randint(0, 4)):
            name = rng.choice([*templates])
            own = templates[name][0].rstrip(".").split()
            own = own[:5] + [w for w in own[5:] if rng.random() > rng.choice((0, 0.15, 0.7))]
            line = own[1:] if rng.random() < 0.2 else own
            fits = {}
            for other, (wording,) in templates.items():
                wording = wording.lower().rstrip(".").split()
                held = common(wording, [w.lower() for w in line])
                if len(wording) - held <= 0.25 * len(wording):
                    fits[other] = held
            lines += [" ".join(line).capitalize() + ".", "Some other words follow below."]
            if fits:
                found.append((max(fits, key=fits.get), len(lines) - 1))
        texts.append("\n".join(lines))
        want.append(found)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: [(x.license, x.line) for x in r.licenses] for r in scan_licenses(docs, templates=templates).collect()}
    assert [got[i] for i in range(len(texts))] == want
    assert 30 < sum(map(len, want))


def test_notices_in_a_very_long_sentence(spark):
    notice = "licensed under the Apache License, Version 2.0"
    filler = "plain words without an end " * 40
    text = (filler + notice + " ") * 300
    docs = spark.createDataFrame([(0, text), (1, "-" * 300_000 + " license"), (2, None)], "doc_id int, text string").union(
        spark.createDataFrame([(3, "")], "doc_id int, text string")
    )
    got = {r.doc_id: r.licenses for r in scan_licenses(docs).collect()}
    assert [x.license for x in got[0]] == ["Apache-2.0"] * 300 and got[1] == got[2] == got[3] == []
    assert scan_licenses(docs.limit(0)).count() == 0


def test_marginals_equal_sums_over_all_labelings():
    rng = np.random.default_rng(0)
    for _ in range(40):
        lengths = rng.integers(1, 5, rng.integers(1, 5)).tolist()
        scores, start, switch = rng.normal(size=(sum(lengths), 3)) * 3, rng.normal(size=3), rng.normal(size=(3, 3))
        first = np.cumsum([0, *lengths[:-1]])
        want = np.zeros_like(scores)
        for a, n in zip(first, lengths):
            for labels in product(range(3), repeat=n):
                steps = start[labels[0]] + sum(switch[x, y] for x, y in zip(labels, labels[1:])) + sum(scores[a + i, y] for i, y in enumerate(labels))
                for i, y in enumerate(labels):
                    want[a + i, y] += np.exp(steps)
        np.testing.assert_allclose(marginals(scores, first, start, switch), want / want.sum(1, keepdims=True), atol=1e-8)


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    model = train_language_model(docs.where("doc_id % 5 <> 0"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "", None), (-3, "12 :-)", None), (-4, "½ ² ①", None)], docs.schema)
    judged = identify_languages(docs.where("doc_id % 5 = 0").union(odd), model).collect()
    assert all(0 <= r.lang_score <= 1 for r in judged)
    assert all((r.lang_pred, r.lang_score) == ("und", 0) for r in judged if r.doc_id < 0)
    right = [r.lang_pred == r.lang for r in judged if r.doc_id >= 0]
    assert sum(right) / len(right) > 0.97


def test_without_labels_every_text_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id int, text string, lang string")
    assert identify_languages(docs, train_language_model(docs)).first().lang_pred == "und"


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    rng = random.Random(6)
    texts = ["x" * rng.randint(0, 300) + str(i) for i in range(6000)] + [None, ""] + ["one very common text " * 9] * 4000 + ["twice", "twice"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shard_by_size(docs, 4).collect()
    assert len(rows) == len(texts)
    size, slots, where = Counter(), defaultdict(set), defaultdict(set)
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
        size[r.shard] += r.size
        slots[r.shard].add(r.slot)
        where[texts[r.doc_id]].add(r.shard)
    assert all(s == set(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == len(texts)
    assert max(size.values()) < 1.02 * min(size.values())
    assert len(where["twice"]) == 1
    assert shard_by_size(docs.limit(0), 4).count() == 0


def test_addresses_by_rule_and_by_template(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "bad.org/p/1": "block", "good.org/p/1": "allow"}
    urls = [
        "https://A.Example.COM/en/5?x=/y", "http://www.example.com/en/5#top", "http://notexample.com/en/5", "http://example.com", "no scheme/en/", None,
        *(f"http://bad.org/p/{i}" for i in range(10, 60)), *(f"http://good.org/p/{i}" for i in range(10, 60)),
        *(f"http://bad.org/p/1{i}" for i in range(100, 200)),
    ]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).collect()}
    assert len(got) == len(urls)
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("a.example.com", "/en/5", "example.com/en/", "block")
    assert (got[1].rule, got[1].verdict) == ("www.example.com/en/", "allow")
    assert (got[2].rule, got[2].verdict) == ("com/", "allow")
    assert (got[3].host, got[3].path, got[3].rule) == ("example.com", "", None)
    assert (got[4].host, got[4].path) == (got[5].host, got[5].path) == ("", "")
    verdicts = {u: got[i].verdict for i, u in enumerate(urls) if got[i].rule is None}
    assert verdicts["http://bad.org/p/25"] == "block" and verdicts["http://good.org/p/25"] == "allow"


@pytest.mark.parametrize("sections", [10, 11, 40])
def test_blocked_sections_say_nothing_about_others(spark, sections):
    rules = {"net/es/": "block", "net/fr/": "block", "net/de/": "allow"}
    names = ["es", "fr", "de", *(f"part-{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(sections)), "2024"]
    urls = [f"http://large.net/{name}/{i}" for name in names for i in range(100 if name in ("es", "fr") else 60)]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).collect()
    assert len(got) == len(urls)
    assert {r.path.split("/")[1] for r in got if r.verdict == "block"} == {"es", "fr"}
    templates = {name: {r.template for r in got if r.path.startswith(f"/{name}/")} for name in ("es", "de", "part-aa", "2024")}
    assert len(set.union(*templates.values())) == 4


def test_sections_deep_in_a_path_are_judged_apart(spark):
    rules = {"deep.org/a/b/c/d/bad/1": "block", "deep.org/a/b/c/d/good/1": "allow"}
    urls = [f"http://deep.org/a/b/c/d/{section}/{i}" for section in ("bad", "good", "other") for i in range(1, 200)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(urls)
    assert {r.path.split("/")[5] for r in got if r.rule is None and r.verdict == "block"} == {"bad"}
    assert all(r.verdict == "block" for r in got if "/bad/" in r.path)
    assert judge_urls(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("block,turn", [(4096, 16384), (16, 40)])
def test_vector_links_match_brute_force(spark, monkeypatch, block, turn):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    monkeypatch.setattr(embedding_dedup, "TURN", turn)
    rng = np.random.default_rng(8)
    base = rng.normal(size=(60, 16))
    x = np.concatenate([base, base[:30] + rng.normal(size=(30, 16)) * 0.1, np.repeat(base[:1], 40, 0), base[1] + rng.normal(size=(150, 16)) * 0.12])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1e300] * 16, [1.0] * 3]
    short = [[1.0, 2.0], [2.0, 4.0], [1.0, 2.0], [-1.0, 0.0]]  # these only link with each other
    rows = [*enumerate(x.tolist()), *((1000 + i, v) for i, v in enumerate(odd)), *((900 + i, v) for i, v in enumerate(short))]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), codewords=4).collect()}
    assert len(got) == len(rows) and all(got[i].n_links == 0 and got[i].kept for i in got if i >= 1000)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    want = linked.sum(1) - 1
    assert all(got[i].n_links <= n for i, n in enumerate(want))
    assert sum(got[i].n_links for i in range(len(x))) >= 0.98 * want.sum() > 0
    assert all(got[i].kept == (got[i].component_id == i) for i in range(len(x)))
    groups = {i: {i} for i in range(len(x))}  # by hand: the links' groups
    for i, j in zip(*np.nonzero(linked)):
        if groups[i] is not groups[j]:
            groups[i] |= groups[j]
            groups.update(dict.fromkeys(groups[j], groups[i]))
    assert np.mean([got[i].component_id == min(groups[i]) for i in range(len(x))]) >= 0.98
    assert [(got[900 + i].n_links, got[900 + i].component_id) for i in range(4)] == [(2, 900), (2, 900), (2, 900), (0, 903)]


def test_rare_pairs_are_found_and_count_for_both_ends(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SAMPLE", 300)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(4000, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.normal(size=base.shape)
    aside -= (aside * base).sum(1, keepdims=True) * base
    x = np.concatenate([base, 0.951 * base + np.sqrt(1 - 0.951**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)])
    rows = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    links = {r.vec_id: r.n_links for r in near_duplicate_vectors(rows).collect()}
    first, second = np.array([links[i] for i in range(4000)]), np.array([links[i + 4000] for i in range(4000)])
    assert (first == second).all() and first.max() == 1
    assert first.mean() >= 0.995
