"""All stages in a row over made-up documents, one of each kind that a stage takes out."""

import corpus_pipeline
from salesmart.llm.near_dedup import document_near_copies
from salesmart.llm.tables import read_table
from tests.llm.rows import documents, edited, prose


def test_stages_in_a_row_leave_each_good_text_once(spark, tmp_path):
    question = prose(900, 30)
    good = [(i, prose(i, 200)) for i in range(60)]
    bad = [(100 + i, "buy now " * 60) for i in range(60)]
    more = [(200, f" {good[3][1]}\n"), (201, edited(good[4][1], 1, 5)), (202, f"{prose(5000, 100)} {question} {prose(5001, 60)}")]
    documents(spark, good + bad + more).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i, _ in good] + [(i, 0, 0) for i, _ in bad]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Of the two copies of text 3, the longer one stays.
    assert set(left) == {i for i, _ in good} - {3} | {200}
    assert all(r.n_ids == len(r.ids) > 200 for r in left.values())


def test_near_copies_leave_the_pipeline_as_their_query_says(spark, sf001):
    kept = corpus_pipeline.dissimilar_texts(spark, read_table(spark, sf001, "documents"), sf001)
    found = document_near_copies(spark, sf001).filter("kept")
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {r.doc_id for r in found.collect()}
