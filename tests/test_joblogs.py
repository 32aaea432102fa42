"""Job-log parsing, rules and digests against DuckDB SQL, plus hand-made rule cases."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesmart.operators import joblogs as ops
from salesmart.plans import joblogs
from tests.oracle import assert_matches

PLANS = Path(joblogs.__file__).parent
NAMES = ["log_line_parse", "log_line_classify", "run_digest", "run_tail_lines"]


def test_first_rule_wins_and_status(spark):
    # Made-up log lines for the test.
    rows = [(1, "j", 1, 1, "[2026-01-01 00:00:00] [j] [INFO] 脚本运行的总时长: 3 秒 ERROR"),
            (1, "j", 1, 2, "  \t "),
            (2, "j", 1, 1, "plain text without prefix"),
            (3, "j", 0, 1, "[2026-01-01 00:00:00] [j] [ERROR] 错误信息: boom")]
    logs = spark.createDataFrame(rows, "run_id bigint, job string, exit_code int, line_no int, line string")
    cats = {r.line_no: r.category for r in ops.classify_lines(ops.parse_lines(logs)).filter("run_id = 1").collect()}
    assert cats == {1: "total_time"}
    digest = {r.run_id: r for r in ops.run_digest(logs).collect()}
    assert digest[1].status == "failed" and digest[1].total_time == 1
    assert digest[2].digest == "plain text without prefix" and digest[2].status == "failed"
    assert digest[3].status == "succeeded_with_errors"
    parsed = {r.run_id: r for r in ops.parse_lines(logs).collect()}
    assert parsed[2].level is None and parsed[2].message == "plain text without prefix"
    assert parsed[3].level == "ERROR" and parsed[3].app == "j"


def test_upkeep_rules(spark):
    logs = spark.createDataFrame([(1, "完成表 a 的OPTIMIZE操作，耗时 2 秒")], "run_id bigint, text string")
    got = logs.select(ops.classify(F.col("text"), ops.upkeep_rules("OPTIMIZE")).alias("c")).first().c
    assert got == "table_time"


def test_warehouse_load_runs_are_digested_by_their_own_rules(spark):
    # Made-up output of one load.
    lines = ["代码总执行时间: 12 秒", "同步时间范围: 2026-06-30", "需要插入的记录数: 5", "需要更新的记录数: 7", "heartbeat"]
    logs = spark.createDataFrame([(1, "warehouse_load", 0, i, line) for i, line in enumerate(lines, 1)],
                                 "run_id long, job string, exit_code int, line_no int, line string")
    digest = ops.run_digest(logs, ops.WAREHOUSE_RULES).first()
    assert (digest.total_time, digest.window, digest.row_counts, digest.error, digest.status) == (1, 1, 2, 0, "succeeded")
    assert digest.digest.split("\n") == lines[:4]
