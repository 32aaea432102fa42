"""Every operator on documents with nulls, empty texts, repeated rows, no rows, and extra columns named like its own."""

import pytest
from pyspark.sql import functions as F

from salesmart.llm.decontaminate import drop_leaks, leaks
from salesmart.llm.exact_dedup import drop_copies
from salesmart.llm.language import predict, train
from salesmart.llm.near_dedup import drop_near_copies
from salesmart.llm.pages import extract
from salesmart.llm.pieces import default_model, encode
from salesmart.llm.quality import document_quality, keep_good
from salesmart.llm.sharding import shard_documents
from tests.llm.rows import documents, prose

CLASHING = ("key", "__key", "score", "kept", "keep_id", "digest", "statistics", "ids", "n_ids", "restored", "predicted",
            "lang_pred", "virtual", "shard", "component_id", "band", "bucket", "hash", "fold", "slot", "label", "quality",
            "size", "runs", "marked", "host", "n_shingles", "held_out", "rank", "row")
LONG = prose(1, 400)
# Two documents without a word, one repeated row, one document without an id.
TEXTS = [(1, LONG), (2, None), (3, ""), (4, " \t\n"), (5, prose(2, 60)), (5, prose(2, 60)), (None, prose(3, 60))]


def _docs(spark, texts):
    docs = documents(spark, texts).withColumn("lang", F.lit(None).cast("string"))
    return docs.select("*", *[F.lit("x").alias(name) for name in CLASHING])


def _benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def _labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


STAGES = {
    "quality": lambda spark, docs: keep_good(docs, _labels(spark, [(1, 1), (2, None), (None, 0)])),
    "exact copies": lambda spark, docs: drop_copies(docs),
    "near copies": lambda spark, docs: drop_near_copies(docs),
    "benchmark": lambda spark, docs: drop_leaks(docs, _benchmark(spark, [(1, prose(9, 30)), (2, None), (None, "a b")])),
}
# Texts that each stage keeps of the seven rows: copies go in the two stages that look for them.
KEPT = {"quality": 7, "exact copies": 4, "near copies": None, "benchmark": 7}


@pytest.mark.parametrize("name", STAGES)
def test_stages_keep_the_columns_of_odd_documents(spark, name):
    docs = _docs(spark, TEXTS)
    out = STAGES[name](spark, docs)
    assert out.columns == docs.columns
    rows = out.collect()
    assert {LONG, prose(2, 60), prose(3, 60)} <= {r.text for r in rows}
    assert KEPT[name] is None or len(rows) == KEPT[name]
    none = STAGES[name](spark, docs.limit(0))
    assert none.columns == docs.columns and none.isEmpty()


def test_other_operators_give_a_row_for_every_odd_document(spark):
    docs = _docs(spark, TEXTS)
    labels = _labels(spark, [(1, 1), (5, 0)])
    jobs = {
        "ids": lambda d: encode(d, default_model()),
        "language": lambda d: predict(d, *train(d)),
        "quality": lambda d: document_quality(d, labels),
        "shards": lambda d: shard_documents(d, 3),
    }
    for name, job in jobs.items():
        assert job(docs).count() == len(TEXTS), name
        assert job(docs.limit(0)).count() == 0, name
    assert leaks(docs, _benchmark(spark, [])).isEmpty()


def test_pages_without_address_or_source(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "not an address", ""), (None, "http://a.b/", "<p>One two.")],
                                  "page_id long, url string, html string").withColumn("text", F.lit("x"))
    texts = {r.page_id: r.text for r in extract(pages.withColumn("path", F.lit("x"))).collect()}
    assert texts == {1: "", 2: "", None: "One two."}
