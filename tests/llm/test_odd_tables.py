"""Every document job on odd tables made up here: empty, nulls, repeats, a very long text, clashing columns."""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline
from tickweave.llm import hidden_markov, language, licenses, lines, mixing, near_copies, packing, passages
from tickweave.sources.tables import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, word string, key string, id int, mark int, size int, k int"
PER_DOCUMENT = [
    hidden_markov.document_scores,
    language.document_languages,
    licenses.document_licenses,
    lines.document_lines,
    mixing.document_mix,
    near_copies.document_near_copies,
    passages.document_passages,
]


def _folder(spark, docs: list[tuple]) -> str:
    rows = [(doc_id, text, lang, source, len(text or ""), 0, "", "", 0, 0, 0, 0) for doc_id, text, lang, source in docs]
    folder = scratch_path(spark, "odd")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(8)
    words = {"en": "the licence of all rights reserved under General Public License is CC BY and".split(), "pt": "os direitos são reservados para quem não lê a licença Cc by".split()}
    made = [(n, " ".join(rng.choices(words[lang], k=rng.randint(1, 80))), lang, f"s{n % 3}") for n in range(60) for lang in [rng.choice(["en", "pt"])]]
    long_text = " ".join(rng.choices(words["en"], k=200_000))
    return [*made, made[4], made[4], (None, "no id", "en", None), (70, None, None, "s1"), (71, "", "en", None), (72, " \n\t", "pt", "s0"), (73, "123 😀", None, "s0"), (74, long_text, "en", "s2")]


@pytest.fixture(scope="module")
def folder(spark, docs):
    return _folder(spark, docs)


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda job: job.__name__)
def test_each_row_has_a_result_and_an_empty_table_none(spark, folder, docs, job):
    got = job(spark, folder).select("doc_id").collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(d[0]) for d in docs)
    assert job(spark, _folder(spark, [])).count() == 0


def test_license_phrases_equal_a_search_word_by_word(spark, folder, docs):
    def expected(doc_id, text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
        found = [(n, label) for phrase, label in phrases.items() for n in range(len(words)) if tuple(words[n : n + len(phrase)]) == phrase]
        places = [n for n, _ in found]
        return str((doc_id, len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))))

    got = licenses.document_licenses(spark, folder).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert sorted(str(tuple(r)) for r in got.collect()) == sorted(expected(d[0], d[1]) for d in docs)


def test_the_pipeline_leaves_other_results_alone(spark, folder):
    groups = near_copies.document_near_copies(spark, folder)
    first, second = corpus_pipeline.run(spark, folder), corpus_pipeline.run(spark, folder)
    rows = sorted(map(str, first.select("doc_id", "start", "length", "ids_crc32").collect()))
    assert rows and rows == sorted(map(str, second.select("doc_id", "start", "length", "ids_crc32").collect()))
    assert groups.count() == 68
    assert corpus_pipeline.run(spark, _folder(spark, [])).count() == 0
    assert packing.document_packing(spark, _folder(spark, [])).count() == 0
