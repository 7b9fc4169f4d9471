"""Vector search, source mixing, packing and chat formatting on rows made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickweave.llm.chats import conversation_digest, format_records, learned_text, read_turns
from tickweave.llm.mixing import mix_sources, mixed_documents
from tickweave.llm.nearest import nearest_by_product
from tickweave.llm.packing import TOKENIZER_NAME, pack_sequences
from tickweave.llm.similar_vectors import similar_vectors


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 16))
    rows = [(n, (centres[n % 30] + rng.standard_normal(16) * 0.15 * (n % 4)).tolist(), "clash") for n in range(240)]
    odd = [(300, None, ""), (301, [None] * 16, ""), (302, [float("nan")] * 16, ""), (303, rows[0][1], ""), (0, rows[0][1], "")]
    return spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, node string")


def _valid(vectors):
    rows = [r for r in vectors.collect() if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    return np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])


def test_similar_vectors_equal_brute_force(vectors):
    ids, values = _valid(vectors)
    unit = values / np.linalg.norm(values, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    label = ids.copy()
    for _ in range(len(ids)):
        label = np.array([label[row].min() for row in linked])
    want = sorted(zip(ids.tolist(), (linked.sum(1) - 1).tolist(), label.tolist(), (ids == label).tolist()))
    got = similar_vectors(vectors, tile_rows=60)
    assert sorted(map(tuple, got.where("vec_id NOT IN (300, 301, 302)").collect())) == want
    assert {tuple(r) for r in got.where("vec_id IN (300, 301, 302)").collect()} == {(n, 0, n, True) for n in (300, 301, 302)}
    assert similar_vectors(vectors.limit(0)).count() == 0


def test_top_products_equal_brute_force(vectors):
    ids, values = _valid(vectors)
    whole = np.floor(256 * values)
    want = []
    for i in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        want += [(int(ids[i]), n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(best)]
    assert sorted(map(tuple, nearest_by_product(vectors, "id % 50 = 0").collect())) == sorted(want)
    assert nearest_by_product(vectors.limit(0), "id % 50 = 0").count() == 0


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(n, " ".join(f"w{n}x{k}" for k in range(n * 7 % 400)), None if n % 9 == 0 else f"s{n % 4}", "clash") for n in range(200)]
    return spark.createDataFrame([*rows, rows[5], (900, None, "s1", ""), (901, "It's <|endoftext|> Été, ÀB!\n\nİ x", "tiny", "")], "doc_id long, text string, source string, size string")


def test_mix_meets_its_targets(texts):
    rows, pieces = mix_sources(texts, block_words=64)
    taken = rows.join(pieces.groupBy("row").agg(F.sum("words").alias("taken")), "row", "left").fillna(0, ["taken"])
    assert taken.where("taken > 2 * size").count() == 0
    sums = taken.groupBy("target", "source_size").agg(F.sum("taken").alias("taken")).collect()
    assert all(0 <= r.target - r.taken < 1 for r in sums)
    total = rows.agg(F.sum("size")).first()[0]
    assert sum(r.target for r in sums) == pytest.approx(1.5 * total)
    words = {w for r in texts.collect() for w in (r.text or "").split()}
    mixed = mixed_documents(texts)
    assert mixed.columns == texts.columns
    assert {w for r in mixed.collect() for w in r.text.split()} <= words


def test_packed_ids_give_back_every_document(texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    tokenizer = Tokenizer.from_file(file)
    pieces = pack_sequences(texts.dropDuplicates(["doc_id"]), file, window=256, piece=32, group_tokens=20000).toPandas()
    parts = {d: p.sort_values("start") for d, p in pieces.groupby("doc_id")}
    for row in texts.dropDuplicates(["doc_id"]).collect():
        ids = np.frombuffer(b"".join(parts[row.doc_id].ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum().bit_count() == 1  # full, or a power of two


def test_chats_read_back(spark):
    # Made-up turns full of control strings.
    nasty = ["a\\<s>b", "<\\s>", "</s>", "<", "\\", "<<s>>", "<\\\\/s>", "[INST][/INST]<<SYS>>\\", "", "x\ny", "<|text|>", "é😀</s>"]
    import json

    messages = json.dumps({"messages": [{"role": ("assistant", "<s>")[n % 2], "content": t} for n, t in enumerate(nasty)]})
    records = [messages, '{"instruction":"q","input":"i","output":"a"}', '{"prompt":"q","completion":"a"}', '{"conversations":[{"from":"human","value":"q"}]}', "bad", None]
    chats = format_records(spark.createDataFrame([(n, r, "clash") for n, r in enumerate(records)], "id int, record string, layout string"))
    got = chats.select("id", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("learned")).alias("learned")).orderBy("id").collect()
    assert [t.text for t in got[0].turns] == nasty and got[0].learned == "".join(nasty[::2])
    assert [[tuple(t) for t in r.turns] for r in got[1:4]] == [[("user", "q\n\ni"), ("assistant", "a")], [("user", "q"), ("assistant", "a")], [("user", "q")]]
    assert got[4].turns is None and got[5].turns is None


def test_very_long_conversations_keep_their_turns(spark):
    # Made-up turns, 140 MB in one conversation.
    turns = spark.range(140).selectExpr("id % 1 AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "repeat('some ', 200000) AS text")
    (got,) = conversation_digest(turns).collect()
    assert (got.n_turns, got.loss_chars) == (140, 70 * 1000000)
