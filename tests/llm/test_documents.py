"""Document operators on small tables made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
import sentencepiece

from corpus_pipeline import one_of_each, own_lines
from pitchline.llm import piece_encoding
from pitchline.llm.decontamination import benchmark_passages
from pitchline.llm.license_scan import scan_licenses
from pitchline.llm.near_duplicates import near_duplicates
from pitchline.llm.piece_encoding import PieceEncoder, encode_pieces
from pitchline.llm.quality import score_quality, train_quality
from pitchline.llm.repeated_lines import drop_repeated_lines
from pitchline.llm.sharding import minimax_cuts, shard_by_size, smallest_capacity
from pitchline.llm.token_counts import count_section_tokens
from pitchline.llm.url_filter import Rule, judge_urls

WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "nar tes vin pol kud".split()]
SCHEMA = "doc_id long, text string, score string, component_id string"


def prose(seed: int, words: int) -> list[str]:
    r = random.Random(seed)
    return [r.choice(WORDS) for _ in range(words)]


def table(spark, rows):
    """Documents with further columns that clash with names the operators use."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)


def brute_groups(texts: dict[int, str], percent: int) -> dict[int, int]:
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_near_duplicates_equal_brute_force(spark):
    base = prose(1, 120)
    texts = {0: None, 1: "", 2: " \t\n", 3: " ".join(base), 4: " ".join(base).upper(), 5: "one two", 6: "One  two", 7: " ".join(prose(2, 9000))}
    for i in range(8, 50):  # copies with one to six exchanged words, and texts that share a long passage
        copy = base.copy()
        for k in random.Random(i).sample(range(120), i % 6 + 1):
            copy[k] = f"new{i if i % 2 else k}"
        texts[i] = " ".join(copy if i < 35 else base[:90] + prose(i, 12))
    for percent in (80, 85):
        rows = near_duplicates(table(spark, texts.items()), percent).collect()
        assert {r.doc_id: r.component_id for r in rows} == brute_groups(texts, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows) and len(rows) == len(texts)
    assert near_duplicates(table(spark, []), 80).count() == 0


def test_benchmark_passages_survive_exchanged_words(spark):
    item = prose(3, 30)
    changed = item.copy()
    changed[7] = changed[19] = "other"
    docs = [(1, " ".join(prose(4, 50) + item + prose(5, 50))), (2, " ".join(prose(6, 9) + changed)), (3, " ".join(prose(7, 200))), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(9, " ".join(item).capitalize() + "."), (10, None), (11, "short one")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in benchmark_passages(table(spark, docs), benchmark).collect()}
    assert found == {(1, 9): 30, (2, 9): 24}
    assert benchmark_passages(table(spark, docs), benchmark.filter("false")).count() == 0


def test_short_benchmark_items_are_found(spark):
    item, brief = prose(30, 15), prose(31, 5)
    changed = item.copy()
    changed[5] = changed[9] = "other"
    docs = [(1, " ".join(prose(32, 40) + changed + prose(33, 40))), (2, " ".join(prose(34, 40) + brief + prose(35, 3))), (3, " ".join([*brief[:4], "other"]))]
    benchmark = spark.createDataFrame([(8, " ".join(item)), (9, " ".join(brief))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in benchmark_passages(table(spark, docs), benchmark).collect()}
    assert found == {(1, 8): 9, (2, 9): 5}


@pytest.mark.parametrize("words", range(12, 19))
def test_any_two_words_of_an_item_may_be_exchanged(spark, words):
    item = prose(50 + words, words)
    places = list(itertools.combinations(range(words), 2))
    docs = [(n, " ".join(prose(100 + n, 30) + ["other" if k in pair else w for k, w in enumerate(item)] + prose(300 + n, 30))) for n, pair in enumerate(places)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id for r in benchmark_passages(table(spark, [*docs, (999, " ".join(prose(999, 3000)))]), benchmark).collect()}
    assert found == set(range(len(places)))


def test_repeated_lines(spark):
    rows = [(i, f"own {i}\n  MENU\t\n\nlast") for i in range(3)] + [(3, "menu"), (4, None), (5, "last\nlast"), (5, "last\nlast")]
    out = drop_repeated_lines(table(spark, rows), min_docs=4).collect()
    found = sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in out)
    assert found == [(i, f"own {i}\n", 4, 2) for i in range(3)] + [(3, "", 1, 1), (4, "", 1, 0), (5, "", 2, 2), (5, "", 2, 2)]
    assert drop_repeated_lines(table(spark, []), 2).count() == 0


def test_one_of_many_copies_keeps_its_lines(spark):
    copied = "\n".join(" ".join(prose(i, 20)) for i in range(40, 43))
    rows = [(i, copied + "\nmenu") for i in range(12)] + [(i, " ".join(prose(i, 30)) + "\nMenu") for i in range(20, 29)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = [(r.text, r.n_chars) for r in one_of_each(spark, own_lines(spark, docs, ""), "").collect()]
    assert sorted(left) == sorted((t, len(t)) for t in [copied, *(" ".join(prose(i, 30)) for i in range(20, 29))])


def test_piece_encoding_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [None, "", " ", "a" * 3000, " " * 45 + "x  y ", "▁ a\n\nb\r\t", "日本語 🙂 é́ ж", " ".join(prose(8, 4000)), "end.\n Next (one) {two}\x00"]
    rows = encode_pieces(table(spark, enumerate(texts)), path).collect()
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert r.ids == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_new_words_are_encoded_together(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoder = PieceEncoder(file.read())
    monkeypatch.setattr(piece_encoding, "CACHED_WORDS", 300)
    monkeypatch.setattr(piece_encoding, "WORDS_AT_ONCE", 70)
    monkeypatch.setattr(piece_encoding, "CHARACTERS_AT_ONCE", 9000)
    single, one_by_one = encoder._encode, []
    monkeypatch.setattr(encoder, "_encode", lambda text: one_by_one.append(text) or single(text))
    r = random.Random(4)
    syllables = ["the", "in", "er", "tion", "ó", "sh", "q", "日", "1", "."]
    texts = [" ".join("".join(r.choices(syllables, k=r.randint(1, 8))) for _ in range(200)) for _ in range(20)]
    texts += ["", "  a\nb \n\n c▁d ", "x" * 50 + " 𒀀y"]
    found = encoder.encode_all(texts)
    assert found == [np.array(encoder.library.encode(t, add_bos=True, add_eos=True), "<u4").tobytes() for t in texts]
    assert {t for t in one_by_one if t} == {"▁" + "x" * 50, "▁𒀀y"}


@pytest.mark.parametrize("rule", ["first", "last", "most"])
def test_section_tokens_add_up(spark, rule):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = count_section_tokens(table(spark, [(1, "One line\n\n\nanother é\n"), (2, None), (3, "")]), path, rule).collect()
    by_id = {r.doc_id: r for r in rows}
    assert sum(s.n_tokens for s in by_id[1].sections) == by_id[1].n_tokens > 0
    assert [s.n_bytes for s in by_id[1].sections] == [9, 1, 1, 11]
    assert by_id[2].n_tokens == by_id[3].n_tokens == 0 and by_id[2].sections == []


def test_smallest_capacity_is_the_least(spark):
    r = random.Random(9)
    for _ in range(200):
        sizes, shards = [r.randrange(9) for _ in range(r.randrange(1, 9))], r.randrange(1, 5)
        best = {(0, 0): 0}
        for n in range(1, shards + 1):
            for end in range(len(sizes) + 1):
                best[n, end] = min(max(best[n - 1, a], sum(sizes[a:end])) for a in range(end + 1) if (n - 1, a) in best)
        cuts = [0, *minimax_cuts(sizes, shards), len(sizes)]
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == smallest_capacity(sizes, shards) == best[shards, len(sizes)]


def test_shards_keep_equal_texts_together(spark):
    rows = [(i, "same" if i % 3 == 0 else f"text {i}" * (i % 7)) for i in range(300)] + [(300, None), (301, "")]
    out = shard_by_size(table(spark, rows), shards=4).collect()
    assert len({r.shard for r in out if r.doc_id % 3 == 0 and r.doc_id < 300}) == 1
    for shard in {r.shard for r in out}:
        slots = sorted(r.slot for r in out if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert shard_by_size(table(spark, [])).count() == 0


def test_url_rules_and_model(spark):
    labelled = [(f"http://{'spam' if i % 2 else 'news'}{i}.net/a", "block" if i % 2 else "allow") for i in range(40)]
    pages = [(1, "HTTP://A.Example.org/es/x?q"), (2, "http://example.org/en"), (3, "http://spam99.net/a"), (4, "http://news99.net/a"), (5, None), (6, "no address")]
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/")]
    pages = spark.createDataFrame(pages, "page_id long, url string")
    out = {r.page_id: r for r in judge_urls(pages, spark.createDataFrame(labelled, "url string, verdict string"), rules).collect()}
    assert (out[1].host, out[1].path, out[1].rule, out[1].verdict) == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert (out[2].rule, out[2].verdict) == ("org/", "allow")
    assert (out[3].verdict, out[4].verdict) == ("block", "allow")
    assert out[5].host == out[6].path == "" and out[5].verdict in ("allow", "block")


def test_licenses_come_from_the_nearest_directory(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a/x.c", "int x;"), ("a/b/COPYING.txt", "# Licensed under the Apache License, Version 2.0."),
        ("a/b/c/y.c", None), ("a/b/own.c", "code\n// Licensed under CC BY-NC 4.0.\nmore"), (None, "text"), ("z.c", ""),
    ]
    out = {r.path: (r.license, r.found_in) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert out["a/x.c"] == out["z.c"] == ("MIT", "LICENSE")
    assert out["a/b/c/y.c"] == ("Apache-2.0", "a/b/COPYING.txt")
    assert out["a/b/own.c"] == ("CC-BY-NC-4.0", "a/b/own.c")
    assert out[None] == (None, None)


def test_licenses_of_files_without_path_or_with_the_same(spark):
    rows = [(None, "MIT License"), (None, "int x;"), (None, None), ("a.c", "Licensed under CC BY 4.0"), ("a.c", "ISC License"), ("a.c", "ISC License"), ("a.c", None)]
    files = spark.createDataFrame([(*r, 0.5, "x") for r in rows], "path string, text string, score double, own string")
    out = sorted((r.path or "", r.license or "") for r in scan_licenses(files).collect())
    assert out == [("", ""), ("", ""), ("", "MIT"), ("a.c", ""), ("a.c", "CC-BY-4.0"), ("a.c", "ISC"), ("a.c", "ISC")]
    assert scan_licenses(files.filter("false")).count() == 0


def test_licenses_of_usual_headers_and_versions(spark):
    gpl = """/* This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version %s of the License, or
 * (at your option) any later version. */
int x;"""
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
    texts = {
        "This project is licensed under the MIT License.": "MIT",
        "// SPDX-License-Identifier: MIT\nint x;": "MIT",
        "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        gpl % 2: "GPL-2.0",
        gpl % 3: "GPL-3.0",
        (gpl % 3).replace("General", "Lesser General"): "LGPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "Licensed under the Apache License, Version 1.1.": "Apache-1.1",
        "Licensed under the Apache License, Version 7.0.": None,
        "    GNU GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007\n\n Copyright (C) 2007": "GPL-3.0",
        "Copyright (c) 2020 A\n\nPermission is hereby granted, free of charge, to any\nperson obtaining a copy of this software and associated\ndocumentation files (the \"Software\"), to deal": "MIT",
        bsd: "BSD-2-Clause",
        bsd + "3. Neither the name of the University nor the names of its contributors\n   may be used to endorse or promote products derived from this software\n   without specific prior written permission.": "BSD-3-Clause",
        "You need a license to fish in the lake with a rod.": None,
    }
    files = spark.createDataFrame([(f"{i}.c", t) for i, t in enumerate(texts)], "path string, text string")
    out = {r.path: r.license for r in scan_licenses(files).collect()}
    assert {t: out[f"{i}.c"] for i, t in enumerate(texts)} == texts


def test_quality_finds_the_bad_passage(spark):
    """Good texts are prose; bad ones hold a shouted stretch somewhere."""
    rows, labels = [], []
    for i in range(300):
        words = prose(i, 250)
        if i % 3 == 0:
            words[100:180] = [w.upper() + "!!" for w in words[100:180]]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 != 0)))
    docs = table(spark, [*rows, (900, None), (901, "")])
    model = train_quality(docs, spark.createDataFrame(labels[:200], "doc_id long, quality int"))
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    held = [(scores[i] >= 0.7) == bool(q) for i, q in labels[200:]]
    assert sum(held) >= 0.95 * len(held) and 0 <= scores[900] == scores[901] <= 1
