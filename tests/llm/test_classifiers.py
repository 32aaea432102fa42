import random

import numpy as np

from salesmart.llm.language import predict, train
from salesmart.llm.quality import document_quality, keep_good, rising_steps
from tests.llm.rows import documents, prose

SYLLABLES = {"aa": "ka ti mo re su".split(), "bb": "zul grö fex ny pid".split()}


def _text(lang: str, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(30))


def test_languages_are_told_apart_and_texts_without_letters_are_undetermined(spark):
    rows = [("aa" if i % 2 else "bb", _text("aa" if i % 2 else "bb", i)) for i in range(60)]
    known = spark.createDataFrame([*rows, (None, "other"), ("cc", None), ("cc", "12 34")], "lang string, text string")
    languages, logs = train(known)
    assert languages == ["aa", "bb"]
    texts = [(1, _text("aa", 900)), (2, _text("bb", 901)), (3, None), (4, ""), (5, "12 !"), (6, _text("aa", 5) * 9000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'x' AS score")
    found = {r.doc_id: r for r in predict(docs, languages, logs).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["aa", "bb", "und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_without_labelled_texts_every_language_is_undetermined(spark):
    languages, logs = train(spark.createDataFrame([], "lang string, text string"))
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert predict(docs, languages, logs).first().lang_pred == "und"


def test_quality_on_held_out_texts(spark):
    # Made-up junk: single words shouted or repeated.
    texts = [(i, prose(i, 80) if i % 3 else f"BUY{i % 7}!! " * 60) for i in range(300)]
    docs = documents(spark, [*texts, (300, None), (301, "")])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(0, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in document_quality(docs, labels).collect()}
    held_out = [r for i, r in found.items() if r.held_out and i < 300]
    assert len(held_out) > 30 and all(r.predicted == int(r.doc_id % 3 > 0) for r in held_out)
    assert found[300].score == found[301].score and all(0 <= r.score <= 1 for r in found.values())
    kept = {r.doc_id for r in keep_good(docs, labels).collect()}
    assert kept == {i for i, r in found.items() if r.predicted}


def test_without_labels_nothing_is_rejected(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert keep_good(documents(spark, [(1, "a"), (2, None)]), labels).count() == 2


def test_rising_steps_pool_neighbours_that_fall():
    steps = rising_steps(np.arange(4), np.array([1, 0, 3, 2]), np.array([2, 2, 3, 4]))
    assert np.allclose(steps, [0.25, 0.25, 5 / 7, 5 / 7])
