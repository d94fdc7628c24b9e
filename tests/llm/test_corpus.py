"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from orderlens.llm import chat, language_model, licences, mixing, near_duplicates, packing, ppm, quality_model, quality_rules, urls, vector_search

#: A folder entry of the tokenizers used by the packing tests.
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \t\n", "one", "a b c d e", "Übung «macht» 日本語 \U0001f600", "x" * 5000, "same words " * 3000]


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with odd texts, copies, near copies, null columns and a repeated row."""
    rng = random.Random(3)
    texts = ODD_TEXTS + [words(rng, rng.randint(60, 300)) for _ in range(60)]
    base = texts[20].split()
    texts += [texts[20], " ".join(base[:-2] + ["changed", "end"]), " ".join(base[:30])]
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[10]], DOCS).cache()


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert quality_rules.judge_quality(none).count() == 0
    assert licences.find_licences(none).count() == 0
    assert language_model.score_corpus(none, none.doc_id > 0).count() == 0
    assert quality_model.score_quality(none, quality_model.train_quality_model([], np.zeros(0))).count() == 0
    assert urls.judge_urls(spark.createDataFrame([], "url string, good int")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest_vectors(vectors, vector_search.build_index(vectors)).count() == 0


@pytest.mark.skipif(not os.path.exists(RANKS), reason="needs the tokenizer files")
def test_packing_keeps_every_token_once(docs):
    assert packing.pack_documents(docs.limit(0), RANKS).count() == 0
    rows = packing.pack_documents(docs, RANKS, max_length=64).collect()
    encode = packing.byte_tokenizer(RANKS).encode_ordinary
    expected = Counter(tuple([*encode(r.text or ""), 0]) for r in docs.collect())
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.ids))
        filled[r.sequence_id].append((r.offset, r.length))
    found = Counter()
    for doc_id, own in pieces.items():
        times = sum(start == 0 for start, _ in own)
        found[tuple(i for _, ids in sorted(own)[::times] for i in ids)] += times
    assert found == expected
    for own in filled.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64


@pytest.mark.skipif(not os.path.exists(RANKS), reason="needs the tokenizer files")
def test_sequences_follow_the_mixed_order(spark, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH_IDS", 20_000)
    rng = random.Random(6)
    # One source has short texts and the other long ones, so patterns of lengths would part them.
    rows = [(i, words(rng, rng.randint(20, 60) if i % 4 else rng.randint(100, 250)), "en", f"s{i % 4 > 0}", 0) for i in range(1600)]
    mixed = corpus_pipeline.mix_by_weight(spark, spark.createDataFrame(rows, DOCS), "").cache()
    position = {r.doc_id: n for n, r in enumerate(mixed.collect())}
    first, ids = {}, Counter()
    for r in corpus_pipeline.pack_sequences(spark, mixed, "").collect():
        first[r.sequence_id] = min(first.get(r.sequence_id, len(rows)), position[r.doc_id])
        ids[r.doc_id] += r.length
        assert position[r.doc_id] - first[r.sequence_id] < 400
    assert len(ids) == len(rows)
    assert sorted(first) == list(range(len(first)))
    assert [first[n] for n in sorted(first)] == sorted(first.values())


def test_lengths_are_packed_tightly():
    rng = random.Random(5)
    counts = Counter(rng.randint(1, 1023) for _ in range(5000))
    patterns = packing.pack_lengths(counts, 1024)
    used = Counter()
    for pattern, n in patterns:
        assert sum(pattern) <= 1024
        for length in pattern:
            used[length] += n
    assert used == counts
    assert sum(k * n for k, n in counts.items()) / (1024 * sum(n for _, n in patterns)) > 0.98


def test_sources_stay_within_one_block_of_their_weights():
    rng = random.Random(1)
    for _ in range(20):
        weights = {str(i): rng.random() + 0.01 for i in range(rng.randint(1, 20))}
        shares = mixing.whole_shares(weights)
        period = sum(shares.values())
        for source, places in mixing.period_places(shares).items():
            for n, place in enumerate(places):
                assert n * period // shares[source] <= place < -(-(n + 1) * period // shares[source])


def test_many_sources_keep_their_weights_until_one_ends():
    rng = random.Random(4)
    for weights in ({n: n for n in range(1, 301)}, {n: n for n in range(1, 1001)}, {n: rng.random() ** 3 + 1e-4 for n in range(300)}):
        blocks = {s: int(w / max(weights.values()) * 150) + 3 for s, w in weights.items()}
        runs = mixing.block_schedule(weights, blocks)
        total, end = sum(weights.values()), min(r["period"] for r in runs if r["first_place"] == 0)
        for r in runs:
            if r["first_place"] == 0:
                share = weights[r["source"]] / total
                assert all(n - 1e-6 < share * (place + 1) + 1 and share * place - 1 < n + 1e-6 for n, place in enumerate(r["places"]))
        assert end > 300
        placed = Counter()
        taken = set()
        for r in runs:
            n = len(r["places"])
            for b in range(r["last_block"] - r["first_block"]):
                taken.add(r["first_place"] + b // n * r["period"] + r["places"][b % n])
            placed[r["source"]] += r["last_block"] - r["first_block"]
        assert placed == blocks and taken == set(range(sum(blocks.values())))


def test_weights_hold_over_repeated_periods():
    weights, blocks = {"a": 0.5, "b": 0.3, "c": 0.2}, {"a": 5_000_000, "b": 3_000_001, "c": 2_000_000}
    runs = mixing.block_schedule(weights, blocks)
    assert [(r["source"], r["period"], len(r["places"])) for r in runs[:3]] == [("a", 10, 5), ("b", 10, 3), ("c", 10, 2)]
    assert sum(r["last_block"] - r["first_block"] for r in runs) == sum(blocks.values())


def test_mixing_keeps_columns_of_any_name(spark):
    names = ["period", "places", "_at", "first_place", "run", "turn", "_doc", "_no", "a.b"]
    rows = [(i, "text " * i, "ab"[i % 2], *range(i, i + len(names))) for i in range(40)]
    table = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    got = mixing.mix_sources(table, block_chars=100)
    assert got.columns == [*table.columns, "block", "place"]
    assert sorted(tuple(r)[:-2] for r in got.collect()) == rows


def test_mixing_places_every_document(docs):
    rows = mixing.in_mixed_order(mixing.mix_sources(docs.withColumn("block", docs.doc_id), block_chars=500)).collect()
    assert len(rows) == docs.count()
    assert [r.place for r in rows] == sorted(r.place for r in rows)
    assert len({(r.source, r.block) for r in rows}) == len({r.place for r in rows})


def test_text_of_sources_stays_near_its_weight(spark):
    rng = random.Random(12)
    rows = [(i, "x" * min(4000, int(rng.lognormvariate(6, 1))), rng.choice("abc")) for i in range(6000)]
    weights, size, text = {"a": 0.5, "b": 0.3, "c": 0.2}, 5000, defaultdict(Counter)
    for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights, size).collect():
        text[r.source][r.place] += len(r.text) + 1
    for source, own in text.items():
        so_far = 0
        for place in range(min(max(x) for x in text.values())):
            assert abs(so_far - weights[source] * place * size) < size + 4001
            so_far += own[place]


def brute_statistics(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(found[i:i + 3]) for i in range(len(found) - 2))
    repeated = {j for i in range(len(found) - 2) if runs[tuple(found[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics(spark):
    texts = [*ODD_TEXTS, "a b c\na b c\n\nd # <e>\n d # <e>", "a a a a", "a b a b a b c", "l\r\nl\r\nl", "\x0bw\x0cw \x85 w"]
    rows = quality_rules.text_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_statistics(r.text), r.text


def test_rules_reject_what_is_odd_in_its_source(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, 100), "en", "s") for i in range(80)] + [(99, " ".join(f"#{w}#$" for w in words(rng, 100).split()), "en", "s")]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in judged.where("not kept").collect()] == [99]


def symbol_texts(rng, shares, first=0, source="s"):
    """Texts of 100 words; a share of the words of each is a symbol."""
    return [(first + i, " ".join(["#"] * round(100 * share) + ["word"[:rng.randint(2, 4)] + str(n) for n in range(100 - round(100 * share))]), "en", source)
            for i, share in enumerate(shares)]


def test_the_spread_of_a_source_moves_its_limits(spark):
    rng = random.Random(8)
    rows = symbol_texts(rng, [0.0] * 150 + [0.3], 0, "plain") + symbol_texts(rng, [rng.uniform(0, 0.3) for _ in range(150)] + [0.3], 1000, "mixed")
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "7 AS word_length", "8 AS word_length_low", "9 AS _lang")
    judged = {r.doc_id: r for r in quality_rules.judge_quality(table).collect()}
    assert not judged[150].kept and judged[1150].kept
    assert {(r.word_length, r.word_length_low, r["_lang"]) for r in judged.values()} == {(7, 8, 9)}


@pytest.mark.parametrize("size", [199, 200])
def test_unusual_sources_of_any_size_keep_their_documents(spark, size):
    rng = random.Random(9)
    rows = symbol_texts(rng, [0.0] * 900, 0, "plain") + symbol_texts(rng, [rng.uniform(0.2, 0.3) for _ in range(size)], 1000, "symbols")
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert judged.where("not kept").count() == 0


def test_near_duplicates_match_exact_similarities(docs):
    runs = {}
    for r in docs.collect():
        own = (r.text or "").split()
        runs[r.doc_id] = Counter(tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4)))
    group = {i: i for i in runs}
    for a in sorted(runs):
        for b in sorted(runs):
            both = sum((runs[a] & runs[b]).values())
            if a < b and both >= 0.8 * (sum(runs[a].values()) + sum(runs[b].values()) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    groups = near_duplicates.near_duplicate_groups(docs)
    assert {r.doc_id: r.group_id for r in groups.collect()} == group
    assert sorted(r.doc_id for r in near_duplicates.keep_one_of_each(docs, groups).collect()) == sorted(set(group.values()))


def test_equal_signatures_do_not_link_different_texts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "dart_signatures", lambda doc, element, weight, documents: np.ones((documents, 64), np.uint64))
    rng = random.Random(7)
    texts = [words(rng, 50) for _ in range(3)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate([*texts, texts[1]])), "doc_id long, text string"))
    assert sorted((r.doc_id, r.group_id) for r in found.collect()) == [(0, 0), (1, 1), (2, 2), (3, 1)]


def template_page(rng, template, similarity):
    """The template with single words changed until five-word runs are left for about ``similarity`` between two such pages."""
    page = list(template)
    shared = 2 * similarity / (1 + similarity)
    for at in rng.sample(range(0, len(page) - 5, 5), round(len(page) * (1 - shared) / 10)):
        page[at + 2] = f"x{rng.getrandbits(40)}"
    return " ".join(page)


def test_groups_of_template_pages_are_exact(spark):
    rng = random.Random(9)
    template = words(rng, 600).split()
    texts = [template_page(rng, template, 0.75) for _ in range(150)]
    for n in range(0, 40, 2):  # each with an edited copy a little above the limit
        own = texts[n].split()
        for at in range(10, 10 + 12 * 25, 25):
            own[at] = f"y{rng.getrandbits(40)}"
        texts[n + 1] = " ".join(own)
    runs = [Counter(tuple(own[i:i + 5]) for i in range(len(own) - 4)) for own in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in group[:]:
        for b in range(a):
            both = sum((runs[a] & runs[b]).values())
            if both >= 0.8 * (runs[a].total() + runs[b].total() - both):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert 20 < len(set(group)) < 150
    assert [r.group_id for r in found.orderBy("doc_id").collect()] == group


def test_long_chains_form_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r.node: r.group_id for r in near_duplicates.connected_groups(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    element = rng.integers(0, 1 << 50, 300, np.uint64)
    a, b = rng.uniform(0.1, 5, 300), rng.uniform(0.1, 5, 300)
    found = near_duplicates.dart_signatures(np.repeat([0, 1], 300), np.tile(element, 2), np.concatenate([a, b]), 2, 2048)
    assert (found[0] == found[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.05)


def test_byte_probabilities_add_up_to_one():
    text = b"\n" * ppm.ORDER + b"the cat sat on the mat and the hat" * 3
    grams, counts = np.unique(ppm.byte_grams(np.frombuffer(text, np.uint8)), return_counts=True)
    tables = ppm.build_contexts(grams, counts, ppm.ORDER)
    for context in (b"e cat", b"zzzzz", b"q the"):
        start = sum(byte << (8 * (i + 1 + ppm.ORDER - len(context))) for i, byte in enumerate(context))
        every = np.array([start + last for last in range(256)], np.uint64)
        assert (10 ** ppm.gram_costs(every, tables)).sum() == pytest.approx(1)


def test_likelihoods_count_tokens_and_rank_seen_text_higher(docs):
    rows = language_model.score_corpus(docs, docs.doc_id % 5 != 1).collect()
    texts = {r.doc_id: (r.text or "").lower().encode().split() + [b"\n"] for r in docs.collect()}
    known = Counter(w for r in docs.collect() if r.doc_id % 5 != 1 for w in texts[r.doc_id])
    scale = sum(known.values()) + 0.5 * (len(known) + 1)
    assert len(rows) == docs.count()
    for r in rows:
        own = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in known for w in own), sum(known.values()))
        assert r.base_score == pytest.approx(sum(math.log10((known[w] + 0.5) / scale) for w in own))
        assert r.score < 0
    per_token = {r.doc_id: r.score / r.n_tokens for r in rows if r.doc_id > 8}
    seen, new = ([s for i, s in per_token.items() if (i % 5 == 1) == held] for held in (False, True))
    assert np.mean(seen) > np.mean(new)


def test_quality_model_is_right_on_texts_it_has_not_seen():
    rng = random.Random(4)
    good = np.array([i % 3 > 0 for i in range(400)]).astype(int)
    texts = [words(rng, 80).upper().encode() if not g else words(rng, 80).encode() for g in good]
    model = quality_model.train_quality_model(texts[:300], good[:300], least_steps=1500)
    assert ((model.scores(texts[300:]) >= 0.3) == good[300:]).mean() > 0.95
    assert model.scores([b"", b" "]) == pytest.approx([0.5, 0.5])


def test_url_rules_and_hosts(spark):
    rows = [("https://WWW.Example.com/en/1?x", None), ("http://a.example.com/en/2", None), ("http://b.com/x#y", None),
            ("http://x.net/es/", None), (None, None), ("no scheme", None), ("http://h.org?q=/a", 1)]
    rows += [("http://bad.org/1", 0)] * 60 + [("http://good.org/1", 1)] * 60
    found = {r.url: r for r in urls.judge_urls(spark.createDataFrame(rows, "url string, good int")).collect()}
    assert [(found[u].host, found[u].path, found[u].rule) for u, _ in rows[:7]] == [
        ("www.example.com", "/en/1", "www.example.com/en/"), ("a.example.com", "/en/2", "example.com/en/"), ("b.com", "/x", "com/"),
        ("x.net", "/es/", "net/es/"), ("", "", None), ("", "", None), ("h.org", "", None)]
    assert [found[u].verdict for u, _ in rows[:4]] == ["allow", "block", "allow", "block"]
    assert (found["http://bad.org/1"].verdict, found["http://good.org/1"].verdict) == ("block", "allow")


def test_sites_under_a_public_suffix_are_judged_apart(spark):
    rows = [("a.good.co.uk", 1)] * 50 + [("a.bad.co.uk", 0)] * 50 + [("b.good.co.uk", None), ("b.bad.co.uk", None)]
    mean = {r.host: r["mean"] for r in urls.host_reputations(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert mean["b.good.co.uk"] > 0.8 and mean["b.bad.co.uk"] < 0.2


def test_searches_find_most_of_the_nearest(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1500, 8)).astype(np.float32)
    vectors[700:1100] = vectors[700]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(-1, None), (-2, [0.0] * 8), (-3, [float("nan")] * 8)]
    table = vector_search.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = defaultdict(list)
    for r in vector_search.nearest_vectors(table.where("vec_id % 20 = 0"), vector_search.build_index(table, 400)).collect():
        found[r.query_id].append((r.rank, r.vec_id))
    hits = 0
    for query, own in found.items():
        scores = vectors.astype(float) @ vectors[query].astype(float)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]
        assert [rank for rank, _ in sorted(own)] == list(range(1, 21))
        hits += len(set(best) & {i for _, i in own})
    assert len(found) == 75 and hits >= 0.9 * 75 * 20


def test_licence_sentences(spark):
    mit = licences.LICENCE_SENTENCES
    texts = ["x\nReleased under the MIT License.\ny", mit["mit-grant"] + ":\n\n" + mit["mit-notice"] + ".", None, "", "No licence here.",
             "Licensed under the Apache License, Version 2.0. You may not use this file except in compliance with the License."]
    rows = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence, len(r.sentences)) for r in rows) == [(0, "MIT", 1), (1, "MIT", 2), (5, "Apache-2.0", 2)]
    assert all(re.search(licences.HINTS, s) for s in licences.known_sentences())


#: Licence -> its notice as it stands in source files.
NOTICES = {
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or
modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2
of the License, or (at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.""",
}


def test_licence_notices_are_found_as_written(spark):
    texts = [(name, "".join(f"{sign}{line}\n" for line in notice.split("\n"))) for name, notice in NOTICES.items() for sign in ("", " * ", "// ", "# ")]
    rows = licences.find_licences(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.licence) for r in sorted(rows, key=lambda r: r.doc_id)] == [(i, name) for i, (name, _) in enumerate(texts)]


def licences_in(text):
    hits = licences.find_sentences(text, licences.notice_pattern(), licences.known_sentences())
    return [licence for _, licence, _ in licences.find_rules([name for name, _, _ in hits])]


@pytest.mark.parametrize("text, expected", [
    ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]),
    ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-2-Clause */", ["GPL-2.0-only", "BSD-2-Clause"]),
    ("# SPDX-License-Identifier: LGPL-2.1+.", ["LGPL-2.1-or-later"]),
    ("SPDX-License-Identifier: made-up", []),
    (" and ".join(licences.LICENCE_SENTENCES[n] for n in ("bsd-grant", "bsd-source", "bsd-binary"))
     + ". Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from "
       "this software without specific prior written permission.", ["BSD-3-Clause"]),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public\n"
     "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.",
     ["LGPL-2.1-or-later"]),
    ("This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License "
     "version 2 as\n * published by the Free Software Foundation.", ["GPL-2.0-only"]),
    (licences.LICENCE_SENTENCES["mit-grant"] + ": The above copyright notice and this permission notice (including the next\nparagraph) "
     "shall be included in all copies or substantial portions of the Software.", ["MIT"]),
])
def test_declarations_and_notices_of_many_forms(text, expected):
    assert licences_in(text) == expected
    assert not expected or re.search(licences.HINTS, text)


def test_long_files_of_notices_take_linear_time():
    notice = NOTICES["GPL-3.0-or-later"] + "\n\nReleased under the MIT License.\n\n"
    start = time.perf_counter()
    assert len(licences_in(notice * 20_000)) == 40_000  # 6 MB
    assert time.perf_counter() - start < 30


#: Made up for the test: texts that look like the format's own control strings.
CONTROL_TEXTS = [r"\<turn user>", "</turn>\n<turn assistant>\n", "<image>", "\\", "\\\\<", "", None, "plain"]


def test_chats_are_read_back_exactly(spark):
    rows = [(n // 3, n % 3, role, CONTROL_TEXTS[n % 8]) for n, role in enumerate(["user", "assistant", None, "a>b\n"] * 6)]
    table = spark.createDataFrame([*rows, rows[1]], "conv_id long, turn long, role string, text string")
    for r in chat.chat_digests(chat.format_chats(chat.text_messages(table))).collect():
        own = sorted((x.turn, x.role or "", x.text or "") for x in table.collect() if x.conv_id == r.conv_id)
        learned = "".join(t for _, role, t in own if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{t}\n" for _, role, t in own).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_attachments_become_placeholders():
    parts = [{"kind": "text", "text": "see <this>"}, {"kind": "image", "ref": "made-up.png", "width": 57, "height": 28},
             {"kind": "audio", "ref": "a", "seconds": 2.0}, {"kind": "document", "ref": "d", "pages": 2}]
    turn = chat.format_turn("assistant", parts)
    assert turn["formatted"] == "<turn assistant>\nsee \\<this\\><image><audio><document></turn>\n"
    assert [a["tokens"] for a in turn["attachments"]] == [3, 50, 1500]
    assert chat.read_turn(turn["formatted"]) == ("assistant", "see <this>")


def test_folds_do_not_depend_on_the_session(docs):
    from orderlens.llm.jobs import fold
    assert all(r.f == zlib.crc32(str(r.doc_id).encode()) % 5 for r in docs.select("doc_id", fold().alias("f")).collect())


def test_a_few_very_long_vectors_hide_no_others(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 8))
    vectors = (centres[rng.integers(0, 40, 2000)] + 0.3 * rng.normal(size=(2000, 8))).astype(np.float32)
    vectors[5] *= 1e4
    vectors[6] *= 1e20
    rows = [(i, v.tolist()[:8 - (i == 7)]) for i, v in enumerate(vectors)]  # one vector has a component less
    vectors[7, 7] = 0
    table = vector_search.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = defaultdict(dict)
    for r in vector_search.nearest_vectors(table.where("vec_id % 20 = 0 OR vec_id = 7"), vector_search.build_index(table, 1000)).collect():
        found[r.query_id][r.vec_id] = r.score
    hits = 0
    for query, own in found.items():
        scores = vectors.astype(float) @ vectors[query].astype(float)
        assert len(own) == 20 and all(np.isclose(scores[v], score, rtol=1e-12) for v, score in own.items())
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & set(own))
    assert len(found) == 101 and hits >= 0.95 * 20 * len(found)


def test_queries_are_not_sent_whole_to_every_executor(spark):
    table = spark.range(400).selectExpr("id AS vec_id", "transform(sequence(1, 8), i -> CAST(sin(id * i + 1) AS FLOAT)) AS embedding")
    found = vector_search.nearest_vectors(table.where("vec_id % 20 = 0"), vector_search.build_index(table, 100), 5)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 20 * 5
