"""Job-log jobs over captured output, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import joblogs as ops
from salesmart.sources.tables import Tables


def log_line_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed non-blank log lines with time, job and level split out."""
    return ops.parse_lines(Tables(spark, folder).job_logs)


def log_line_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines bucketed by the first matching keyword rule; unmatched lines dropped."""
    return ops.classify_lines(ops.parse_lines(Tables(spark, folder).job_logs))


def run_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: counts by category, the real status, and the digest text."""
    return ops.run_digest(Tables(spark, folder).job_logs)


def run_tail_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The last 50 non-blank lines of every run."""
    return ops.tail_lines(ops.parse_lines(Tables(spark, folder).job_logs))
