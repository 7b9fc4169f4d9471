"""Collocations, compared with counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickweave.llm import collocations
from tickweave.llm.collocations import mine_collocations
from tickweave.llm.tries import DoubleArrayTrie


def test_trie_counts_keys_at_all_positions():
    rng = random.Random(3)
    keys = sorted({bytes(rng.choices(b"ab\xc3c", k=rng.randint(1, 6))) for _ in range(300)} | {bytes([b]) for b in range(97, 200)})
    rng.shuffle(keys)
    trie, text = DoubleArrayTrie(keys), bytes(rng.choices(b"ab\xc3cd", k=5000))
    counts = trie.count(np.frombuffer(text + b"\xff", np.uint8), np.arange(len(text)), 0, len(keys))
    assert counts.tolist() == [sum(text.startswith(key, at) for at in range(len(text))) for key in keys]
    assert trie.follow(b"\xff") == -1 and trie.number[trie.follow(keys[5])] == 5


def _plain(docs: list[tuple], least: int, top: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for k in range(1, 5):
                counts[lang].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    result = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in chosen.items():
            longer = [b for q, b in chosen.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in longer):
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, n, p.decode(), -a, l, r, words[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("trie_bytes", [1 << 23, 1500])
def test_collocations_equal_counting_everything(spark, monkeypatch, trie_bytes):
    monkeypatch.setattr(collocations, "TRIE_BYTES", trie_bytes)
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(collocations, "COUNTED_HASHES", 500)
    rng = random.Random(4)
    words = ["New", "York", "city", "of", "ñandú", "é", "a", "aa", "the", "x" * 300, "i-o", "\x00"]
    docs = []
    for n in range(300):
        parts = [rng.choice(["new  York\tCITY of", "the ñandú", "a a a a", rng.choice(words)]) + rng.choice([" ", " ", "\t ", ", ", ".", "\r\n"]) for _ in range(rng.randint(0, 40))]
        docs.append((rng.choice(["en", "es", None, "und", ""]), "".join(parts)))
    docs += [("en", None), (None, ""), ("fr", "one two"), ("en", "of the " * 20000), *[docs[0]] * 9]
    table = spark.createDataFrame([(lang, text, 1, 2) for lang, text in docs], "lang string, text string, n long, phrase long")
    got = mine_collocations(table, min_count=5, top=40)
    assert sorted(map(tuple, got.collect())) == _plain(docs, 5, 40)


def test_texts_are_counted_only_against_phrases_of_their_language(spark, monkeypatch):
    monkeypatch.setattr(collocations, "TRIE_BYTES", 100)
    passes = collocations._passes({"en": 250, "es": 60, "de": 50, "fr": 40, "it": 30})
    assert passes == [(["en"], 0, 3), (["en"], 1, 3), (["en"], 2, 3), (["es", "it"], 0, 1), (["de", "fr"], 0, 1)]
    assert collocations._passes({}) == []

    texts = spark.createDataFrame([("en", "one two, " * 9), ("es", "uno dos tres, " * 9), ("fr", "un")], "lang string, text string")
    read, stored = [], collocations.stored
    monkeypatch.setattr(collocations, "TRIE_BYTES", 60)
    monkeypatch.setattr(collocations, "stored", lambda df, name: read.append((name, got := stored(df, name))) or got)
    _, totals = collocations.phrase_counts(texts, 5)
    langs = [sorted(r.lang for r in df.where("number < 0").collect()) for name, df in read if name == "phrase-counts"]
    assert langs == [["es"], ["es"], ["en"]]
    assert sorted(map(tuple, totals.collect())) == [("en", 18), ("es", 27)]


def test_no_candidates(spark):
    table = spark.createDataFrame([("en", "one two three"), ("en", None)], "lang string, text string")
    assert mine_collocations(table).count() == 0
    assert mine_collocations(table.limit(0)).count() == 0
