"""The paged REST data source over file-backed made-up pages."""

import json

import pytest

from salesmart.sources import paged_api


def _write(root, endpoint, key, scope, pages_):
    d = root / endpoint / key / scope
    d.mkdir(parents=True)
    for i, p in enumerate(pages_, start=1):
        (d / f"{i}.json").write_text(p if isinstance(p, str) else json.dumps(p), encoding="utf-8")


def _exam(key, n, count, status="Y"):
    # Made-up exam results for the test.
    return {"status": status, "pageCount": count,
            "results": [{"examId": key, "userid": str(n), "reexam": "0", "userName": "u", "makeUp": "",
                         "stateValue": "60", "state": "pass", "examName": "e", "gradetime": "2026-01-02 03:04:05"}]}


def _read(spark, root, queries, strict):
    paged_api.register(spark)
    return (spark.read.format("paged_api").option("url", f"file://{root}/{{endpoint}}/{{query_key}}/{{scope}}/"
                                                  "{page_no}.json")
            .option("queries", json.dumps(queries)).option("pause", "0").option("strict", strict).load())


def test_many_queries_together_keep_the_pace(spark, tmp_path):
    queries = [["exam_results", f"P{i}", "current"] for i in range(7)]
    for _, key, scope in queries:
        _write(tmp_path, "exam_results", key, scope, [_exam(key, n, 2) for n in (1, 2)])
    pause, lanes = 0.2, 3
    landed = _read(spark, tmp_path, queries, "true")
    paced = (spark.read.format("paged_api").option("url", f"file://{tmp_path}/{{endpoint}}/{{query_key}}/{{scope}}/{{page_no}}.json")
             .option("queries", json.dumps(queries)).option("pause", str(pause)).option("lanes", str(lanes)).load())
    times = sorted(r.fetched_at for r in paced.select("fetched_at").collect())
    assert paced.rdd.getNumPartitions() == lanes and len(times) == landed.count() == 14
    # Lanes start when a task is free, so up to one request of each may come early.
    for i, first in enumerate(times):
        for k, last in enumerate(times[i:]):
            assert (last - first).total_seconds() >= (k - lanes) * pause
