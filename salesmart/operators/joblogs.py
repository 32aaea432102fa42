"""Job-log digestion: parse captured output lines, bucket them by keyword rules, digest each run.

Rules are data: an ordered list of (category, alternatives), where an alternative is a
list of substrings that must all occur. The first matching rule wins; unmatched lines are
dropped. Every test is a native ``contains``, so classification stays in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import trim_spaces

Rules = Sequence[tuple[str, Sequence[Sequence[str]]]]

# Keyword rules of the replication job's output, in the order they are tried.
REPLICATION_RULES: Rules = [
    ("total_time", [["脚本运行的总时长"]]),
    ("fail", [["同步数据没有成功"]]),
    ("error", [["错误信息"], ["ERROR"]]),
    ("sync_dates", [["需要同步的日期"]]),
    ("large_table", [["数据同步完成", "总耗时", "插入的行数"]]),
    ("full_refresh", [["全量刷新完成", "总耗时", "其中"]]),
    ("small_table", [["数据同步完成", "同步的行数"], ["查询用时", "总查询到的行数"]]),
]

# Keyword rules of the warehouse load job's output.
WAREHOUSE_RULES: Rules = [
    ("total_time", [["代码总执行时间"]]),
    ("error", [["错误信息"], ["ERROR"]]),
    ("window", [["同步时间范围"]]),
    ("row_counts", [["需要插入的记录数"], ["需要更新的记录数"]]),
    ("fetch_time", [["从个人数据库 SQL 查询花费时间"]]),
    ("query_time", [["结束，耗时"]]),
]


def upkeep_rules(operation: str) -> Rules:
    """Keyword rules of the table upkeep jobs; ``operation`` is VACUUM ANALYZE, ANALYZE or OPTIMIZE."""
    return [
        ("total_time", [["总计耗时"]]),
        ("error", [["错误"], ["ERROR"]]),
        ("table_time", [["完成表", f"的{operation}操作", "耗时"]]),
    ]


LINE_PATTERN = r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] \[([^\]]*)\] (.*)$"


def parse_lines(logs: DataFrame) -> DataFrame:
    """Trimmed non-blank lines, with the ``[time] [job] [LEVEL]`` prefix split out when present."""
    text = trim_spaces("line")
    lines = logs.select("run_id", "line_no", text.alias("text")).filter(F.col("text") != "")
    t = F.col("text")
    has_prefix = t.rlike(LINE_PATTERN)

    def part(i: int) -> Column:
        return F.when(has_prefix, F.regexp_extract(t, LINE_PATTERN, i))

    return lines.select(
        "run_id", "line_no", "text",
        F.try_to_timestamp(part(1), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz").alias("logged_at"),
        part(2).alias("app"), part(3).alias("level"),
        F.when(has_prefix, F.regexp_extract(t, LINE_PATTERN, 4)).otherwise(t).alias("message"))


def classify(text: Column, rules: Rules) -> Column:
    """The first rule category whose alternatives match ``text``; NULL when none does."""
    out = None
    for category, alternatives in rules:
        test = None
        for terms in alternatives:
            alt = None
            for term in terms:
                c = text.contains(term)
                alt = c if alt is None else alt & c
            test = alt if test is None else test | alt
        out = F.when(test, F.lit(category)) if out is None else out.when(test, F.lit(category))
    return out


def classify_lines(parsed: DataFrame, rules: Rules = REPLICATION_RULES) -> DataFrame:
    return (parsed.select("run_id", "line_no", classify(F.col("text"), rules).alias("category"), "text")
            .filter(F.col("category").isNotNull()))


def tail_lines(parsed: DataFrame, n: int = 50) -> DataFrame:
    """The last ``n`` lines of every run; ``pos`` counts from 1 at the earliest kept line.

    The descending rank is a per-run top-n (planned as a group limit), so at most ``n`` rows
    per run reach the second, ascending numbering.
    """
    last = Window.partitionBy("run_id").orderBy(F.col("line_no").desc())
    kept = parsed.withColumn("__rn", F.row_number().over(last)).filter(F.col("__rn") <= n)
    first = Window.partitionBy("run_id").orderBy("line_no")
    return kept.select("run_id", F.row_number().over(first).cast("int").alias("pos"), "line_no", "text")


def run_digest(logs: DataFrame, rules: Rules = REPLICATION_RULES, tail: int = 50) -> DataFrame:
    """Per run: counts by category, the real status, and the digest text in section order.

    Any error or failure line makes the status ``succeeded_with_errors``; otherwise the exit
    code decides. Without a classified line the digest is the run's last ``tail`` lines.
    """
    parsed = parse_lines(logs)
    classified = classify_lines(parsed, rules)
    names = [c for c, _ in rules]
    per_run = classified.groupBy("run_id").agg(
        *[F.count_if(F.col("category") == c).alias(c) for c in names],
        F.expr("listagg(text, '\\n') WITHIN GROUP (ORDER BY array_position(array("
               + ", ".join(f"'{c}'" for c in names) + "), category), line_no)").alias("__sections"))
    tails = tail_lines(parsed, tail).groupBy("run_id").agg(
        F.expr("listagg(text, '\\n') WITHIN GROUP (ORDER BY pos)").alias("__tail"))
    runs = logs.groupBy("run_id").agg(F.min("job").alias("job"), F.max("exit_code").alias("exit_code"))
    out = runs.join(per_run, "run_id", "left").join(tails, "run_id", "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names]
    bad = F.lit(False)
    for c in ("error", "fail"):
        if c in names:
            bad = bad | (F.coalesce(F.col(c), F.lit(0)) > 0)
    status = (F.when(bad, F.lit("succeeded_with_errors")).when(F.col("exit_code") == 0, F.lit("succeeded"))
              .otherwise(F.lit("failed")))
    return out.select("run_id", "job", "exit_code", *counts, status.alias("status"),
                      F.coalesce("__sections", "__tail").alias("digest"))
