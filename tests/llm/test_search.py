import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesmart.llm import search as ranked
from salesmart.llm.search import benchmark_neighbours, build_index, search
from tests.llm.rows import documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def _terms(text):
    return WORD.findall((text or "").translate(LOWER))


def _expected(texts, questions, top):
    """The ranking by scoring every document for every question."""
    docs = [(i, Counter(_terms(text))) for i, text in texts]
    docs = [(math.inf if i is None else i, sum(c.values()), c) for i, c in docs if c]
    total, holders = sum(n for _, n, _ in docs), Counter(w for *_, c in docs for w in c)
    asked = defaultdict(set)
    for item, text in questions:
        asked[item].update(_terms(text))
    out = {}
    for item, words in asked.items():
        scores = []
        for i, n, c in docs:
            m = 10 + 90 * n * len(docs) // total
            weights = {w: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holders[w] + 1))) for w in words if w in c}
            scores.append((-sum(v * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w, v in weights.items()), i))
        for rank, (score, i) in enumerate(sorted(s for s in scores if s[0])[:top], 1):
            out[item, rank] = None if i == math.inf else i, -score
    return out


def _found(spark, texts, questions, top=10):
    asked = spark.createDataFrame(questions, "item_id long, text string")
    rows = search(build_index(documents(spark, texts)), asked, top).collect()
    found = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rows}
    assert len(found) == len(rows)
    return found


TEXTS = [(i, prose(i, 5 + i % 60, 300)) for i in range(900)]
ODD = [(1000, None), (1001, ""), (1002, "?! -"), (1003, "W1-w2_W1 É É é"), (None, "w1 w2 w3"), (None, "w1 w2 w3"), (5, "w1 w2 w3"),
       (5, "w1 w2 w3"), (1004, "w7 " * 30000), (1005, "w1\x00w2"), (1006, "née w8")]
QUESTIONS = [(1, "w1 w2 w3 w2"), (2, prose(77, 200, 300)), (3, "É"), (4, None), (5, ""), (6, "nowhere"), (None, "w7 nowhere"),
             (7, "w8"), (7, "NÉE w9"), (8, prose(3, 8, 300))]


# Small segments carry the bar from one to the next; small steps and no rare words leave all to skipping; all rare leaves none.
@pytest.mark.parametrize("words, step, rare", [(1 << 20, 256, 1 / 64), (500, 4, 0), (4000, 16, 0.2), (4000, 16, 1)])
def test_ranking_agrees_with_scoring_all_documents(spark, monkeypatch, words, step, rare):
    for name, value in (("SEGMENT_WORDS", words), ("STEP", step), ("RARE_SHARE", rare)):
        monkeypatch.setattr(ranked, name, value)
    assert _found(spark, TEXTS + ODD, QUESTIONS) == _expected(TEXTS + ODD, QUESTIONS, 10)


def test_questions_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked, "PASS_WORDS", 60)
    assert _found(spark, TEXTS, QUESTIONS, 3) == _expected(TEXTS, QUESTIONS, 3)


def test_empty_tables_and_columns_named_alike(spark):
    assert _found(spark, [], QUESTIONS) == {} == _found(spark, TEXTS[:9], [])
    docs = documents(spark, TEXTS[:9]).select("*", *[F.lit("x").alias(c) for c in ("ids", "words", "docs", "times", "item_id")])
    asked = spark.createDataFrame(QUESTIONS, "item_id long, text string").withColumn("word", F.lit("x"))
    assert search(build_index(docs), asked).count() > 0


def test_files_of_the_index_stay_small_however_much_a_task_reads(spark, monkeypatch, tmp_path):
    kept, store = {}, ranked.stored
    monkeypatch.setattr(ranked, "SEGMENT_WORDS", 500)
    monkeypatch.setattr(ranked, "stored", lambda df, label, **options: kept.setdefault(label, store(df, label, **options)))
    documents(spark, TEXTS).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(QUESTIONS, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in benchmark_neighbours(spark, str(tmp_path)).collect()}
    assert found == _expected(TEXTS, QUESTIONS, 10)
    segments = [r["count"] for r in kept["search-index"].groupBy(F.input_file_name()).count().collect()]
    assert sum(segments) > 40 and max(segments) <= 4
