"""Operators on document texts, compared with plain Python on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tickweave.llm.language import grams_present, held_out, identify_language, keep_known_languages, learn_languages
from tickweave.llm.licenses import scan_licenses
from tickweave.llm.lines import drop_recurring_lines
from tickweave.llm.near_copies import _tile_links, keep_one_per_group, near_copy_groups, simhash
from tickweave.llm.passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, source string, row string, fp int"


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéior", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, repetition, and null, empty and repeated rows."""
    base, shared = _prose(1, 300), _prose(2, 120)
    texts = [base, base, base.replace("a", "b", 1), _prose(3, 80) + "\n" + shared, shared + " " + _prose(4, 90), "la " * 400, None, "", " \n ", "one two", "x" * 1000, _prose(5, 50), _prose(5, 50)]
    rows = [(n, t, "s", "clash", 1) for n, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, base, None, None, None)], SCHEMA)


def _plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_brute_force(docs):
    rows = docs.collect()
    prints = [_plain_simhash(r.text) for r in rows]
    assert prints == [simhash(r.text) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None) for g in group}
    want = Counter((r.doc_id, f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))
    assert Counter(map(tuple, near_copy_groups(docs).collect())) == want
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(least.values()))


def test_a_long_text_needs_few_bytes_a_word():
    text = "ab cd ef gh " * 50_000
    simhash(text)
    tracemalloc.start()
    simhash(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120 * 200_000


def test_tiles_of_uneven_size_link_all_near_fingerprints():
    rng = np.random.default_rng(6)
    fps = np.unique(rng.integers(0, 1 << 62, 1500))
    fps = np.unique(np.concatenate([fps, fps[:700] ^ 5]))
    rng.shuffle(fps)
    tile = np.repeat([0, 1], [1100, len(fps) - 1100])
    found = _tile_links(4)(pa.table({"fp": fps, "tile": tile, "low_tile": np.zeros_like(fps)})).to_pydict()
    near = np.bitwise_count(fps[:1100, None] ^ fps[None, 1100:]) <= 4
    linked = {*fps[:1100][near.any(1)].tolist(), *fps[1100:][near.any(0)].tolist()}
    assert {*found["a"], *found["b"]} == linked and len(linked) > 300


def test_near_copies_of_an_empty_table(docs):
    assert near_copy_groups(docs.limit(0)).count() == 0
    assert keep_one_per_group(docs.limit(0)).count() == 0


def test_repeated_passages_equal_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[i : i + 400] for _, t in rows for i in range(len(t) - 399))
    want = Counter()
    for doc_id, text in rows:
        gone = {k for i in range(len(text) - 399) if seen[text[i : i + 400]] > 1 for k in range(i, i + 400)}
        kept = bytes(b for k, b in enumerate(text) if k not in gone)
        want[doc_id, hashlib.sha256(kept).hexdigest(), len(text), len(gone), sum(k - 1 not in gone for k in gone)] += 1
    got = remove_repeated_passages(docs).withColumn("kept", F.sha2("kept", 256))
    assert Counter(map(tuple, got.collect())) == want
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_recurring_lines_go_and_copied_documents_stay(spark):
    boiler = [(n, f"{_prose(n, 30)}\nPage {n} of our great newsletter\n{_prose(n + 99, 20)}", 1) for n in range(8)]
    copies = [(50 + n, "first line here\nsecond line here\nthird line here", 1) for n in range(9)]
    docs = spark.createDataFrame([*boiler, *copies, (90, None, None), (91, "", None)], "doc_id long, text string, n_lines int")
    got = {r.doc_id: r for r in drop_recurring_lines(docs).collect()}
    for doc_id, text, _ in boiler:
        assert got[doc_id].text == "\n".join(text.split("\n")[::2]) and got[doc_id].n_dropped == 1
    assert all(got[d].text == t and got[d].n_dropped == 0 for d, t, _ in copies)
    assert got[90].text is None and got[91].text == "" and got[91].n_lines == 0


def test_lines_recur_by_the_number_of_different_documents(spark):
    footer = "\n\nWritten for you\nAll about gardens\n\nLes."
    footed = [(n, _prose(n, 30) + footer) for n in range(6)]
    copied = [(100 + n, _prose(200, 30) + footer) for n in range(20)]
    refrain = "\n".join(f"{_prose(300 + n, 12)}\nla la la" for n in range(7))
    body = _prose(400, 200).split()
    near = ["\n".join(" ".join([*body[:at], f"new{'abcdefgh'[n]}", *body[at:]][k : k + 20]) for k in range(0, 201, 20)) for n, at in enumerate(range(185, 193))]
    docs = spark.createDataFrame([*footed, *copied, (300, refrain), *[(400 + n, t) for n, t in enumerate(near)]], "doc_id long, text string")
    got = {r.doc_id: r for r in drop_recurring_lines(docs).collect()}
    assert all(got[d].text.strip() == t.removesuffix(footer) and got[d].n_dropped == 3 for d, t in [*footed, *copied])
    assert got[300].text == refrain
    assert [got[400 + n].text for n in range(len(near))] == near


def test_templates_have_variable_words_without_digits(spark):
    names = ["Ana", "Bob", "Cid", "Dora", "Eva", "Finn"]
    by = [f"This article was written by {name} for readers of the Daily News" for name in names]
    seen = [f"This article was first seen in {name} and then sent around town" for name in names]
    other = "This article was never like any other one that we had read"
    docs = spark.createDataFrame([(n, f"{_prose(n, 30)}\n{line}") for n, line in enumerate([*by, *seen, other])], "doc_id long, text string")
    got = {r.doc_id: r.n_dropped for r in drop_recurring_lines(docs).collect()}
    assert got == {n: int(n < 12) for n in range(13)}


def test_license_notices(spark):
    texts = [
        "Some text. All  Rights-Reserved! all rights reserved",
        "CC BY 4.0 and cc by",
        "Intro words.\nLicensed under the Apache License, Version 2.0.\nThe end",
        "xcc by, cc bye, éall rights reserved",
        None,
        "",
        "Released by the MIT",
    ]
    got = scan_licenses(spark.createDataFrame([(n, t, "clash") for n, t in enumerate(texts)], "doc_id long, text string, labels string"))
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == [
        (0, 8, 2, 2, 5, "reserved", "reserved", 1.0),
        (1, 7, 2, 0, 5, "cc-by", "cc-by", 1.0),
        (2, 12, 0, None, None, "", "apache-2.0", 1.0),
        (3, 7, 0, None, None, "", "", 0.0),
        (4, 0, 0, None, None, "", "", 0.0),
        (5, 0, 0, None, None, "", "", 0.0),
        (6, 4, 0, None, None, "", "", 0.0),
    ]


def test_license_notices_that_wrap(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files"
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that"
    texts = [_prose(n, n) + "\n" + text + "\n" + _prose(n + 1, 50) for text in (mit, bsd) for n in range(0, 60, 7)]
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["mit"] * 9 + ["bsd"] * 9


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = learn_languages(docs.where(~held_out()))
    tested = identify_language(docs.where(held_out()), model)
    assert tested.where("lang = lang_pred").count() >= 0.95 * tested.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 - 34",)], "text string")
    assert {tuple(r)[1:] for r in identify_language(odd, model).collect()} == {("und", 0.0)}
    assert learn_languages(docs.limit(0)) is None


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 - 34", None), (3, None, None), (4, "é", None)], "doc_id long, text string, lang string")
    kept = keep_known_languages(docs, learn_languages(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_emoji_are_no_letters():
    assert not grams_present("\U0001f600 12 \U0001f680").any()
    assert grams_present("\U00010400\U00010401").any()
