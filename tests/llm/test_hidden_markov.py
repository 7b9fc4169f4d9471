"""The hidden Markov model, compared with sums over all paths and plain word counts."""

from __future__ import annotations

import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickweave.llm import hidden_markov
from tickweave.llm.hidden_markov import HiddenMarkov, held_out, score_texts


@pytest.fixture
def model():
    rng = np.random.default_rng(1)
    share = lambda *shape: rng.dirichlet(np.ones(shape[-1]), shape[:-1])
    return HiddenMarkov(share(3), share(3, 3), share(3, 5).T)


def _paths(model: HiddenMarkov, units: list[int]):
    """Every path of states with its probability."""
    for path in itertools.product(range(3), repeat=len(units)):
        p = model.start[path[0]] * math.prod(model.move[a, b] for a, b in zip(path, path[1:]))
        yield path, p * math.prod(model.emit[u, s] for u, s in zip(units, path))


def test_likelihood_and_counts_equal_the_sum_over_all_paths(model):
    texts = [[0], [4, 2, 2, 0, 1], [3, 3], [1, 0, 4, 4, 2, 3]]
    start, move, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    totals = []
    for units in texts:
        totals.append(sum(p for _, p in _paths(model, units)))
        for path, p in _paths(model, units):
            start[path[0]] += p / totals[-1]
            np.add.at(move, (path[:-1], path[1:]), p / totals[-1])
            np.add.at(emit, (units, path), p / totals[-1])
    flat, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
    assert np.allclose(model.log10_likelihoods(flat, lengths), np.log10(totals))
    for got, want in zip(model.expected_counts(flat, lengths), (start, move, emit)):
        assert np.allclose(got, want, rtol=1e-4, atol=1e-5)


@pytest.mark.parametrize("rare_share", [1 << 20, 20])
def test_base_score_and_counts(spark, monkeypatch, rare_share):
    monkeypatch.setattr(hidden_markov, "RARE_SHARE", rare_share)
    docs = [(n, f"The cat  saw {'Dog' * (n % 4)}\tñ{n % 9} É") for n in range(60)]
    docs += [(None, "no id"), (70, None), (71, ""), (72, " \n "), (73, "new words " * 30000), docs[3]]
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, word string, row int")
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or "")), None]
    held = lambda d: d is not None and zlib.crc32(str(d).encode()) % 7 == 2
    c = Counter(x for d, t in docs if not held(d) for x in tokens(t))
    n, v = c.total(), len(c)
    got = score_texts(table, held_out(), states=2, rounds=2).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert len(got) == len(docs)
    for r, (doc_id, text) in zip(sorted(got, key=key), sorted(docs, key=key)):
        found = tokens(text)
        assert tuple(r)[:5] == (doc_id, held(doc_id), len(found), sum(c[x] > 0 for x in found), n)
        assert math.isclose(r.base_score, sum(math.log10((c[x] + 1) / (n + v + 1)) for x in found), rel_tol=1e-9)
        assert -math.inf < r.score < 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    got = score_texts(docs, F.lit(True), states=2).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got} == {(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)}
    assert score_texts(docs.limit(0), held_out()).count() == 0


def test_held_out_texts_are_likelier_than_by_word_frequency(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = score_texts(docs, held_out()).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert got[0] / got[2] > got[1] / got[2] + 0.1
