"""Ranked search, compared with scoring every document for every query in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tickweave.llm import ranked_search
from tickweave.llm.ranked_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> Counter:
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def _plain(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counted = [(doc_id, _terms(text)) for doc_id, text in docs]
    holding, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    result = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counted:
            m = 50 + 50 * c.total() * holding // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * holding + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in _terms(text) if c[t])
            if score > 0:
                scored.append((-score, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("shard_entries", [1 << 20, 300])
def test_search_equals_scoring_everything(spark, monkeypatch, shard_entries):
    monkeypatch.setattr(ranked_search, "SHARD_ENTRIES", shard_entries)
    monkeypatch.setattr(ranked_search, "LEAF_DOCUMENTS", 4)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 40)
    rng = random.Random(5)
    words = [f"{'abcdefgh'[n % 8]}{n}ñ" for n in range(60)]
    text = lambda n: " ".join(rng.choices(words, [1 / (k + 1) for k in range(60)], k=n))
    docs = [(n, text(rng.randint(1, 40))) for n in range(400)]
    docs += [(1000 + n, docs[7][1].upper()) for n in range(90)]  # many equal texts, so ties
    docs += [(2000, None), (2001, ""), (2002, "-- !"), (2003, text(30000)), (2004, "A0Ñ a0ñ")]
    items = [(n, text(rng.randint(1, 25))) for n in range(12)] + [(12, None), (13, "unseen"), (14, docs[7][1])]
    table = spark.createDataFrame([(d, t, "clash", 1) for d, t in docs], "doc_id long, text string, item_id string, rank int")
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = search_documents(table, asked, top=50)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == _plain(docs, items, 50)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
