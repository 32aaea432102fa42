"""Table upkeep: per-column statistics, planner statistics, and compaction of day-partitioned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATS_SCHEMA = "table string, column string, rows bigint, nulls bigint, distinct bigint, min string, max string"
SCALAR = (T.NumericType, T.StringType, T.TimestampNTZType, T.TimestampType, T.DateType, T.BooleanType)


def _render(c: Column, dtype: T.DataType) -> Column:
    """Text of a value: timestamps as yyyy-MM-dd HH:mm:ss, decimals in plain notation."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def column_statistics(df: DataFrame, table: str) -> DataFrame:
    """Rows, NULLs, distinct non-NULL values, and rendered min and max of every top-level column.

    Columns of list or other composite types get only rows and NULLs. Each column is counted by
    value in a narrow pass that reads nothing else and shuffles each value once per task, so no
    row is copied for each distinct count.
    """
    found = None
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, SCALAR):
            counted = df.groupBy(c.alias("value")).agg(F.count("*").alias("n"))
            value = F.col("value")
            figures = counted.agg(F.sum("n"), F.sum(F.when(value.isNull(), F.col("n"))), F.count(value),
                                  _render(F.min(value), f.dataType), _render(F.max(value), f.dataType))
        else:
            figures = df.agg(F.count("*"), F.count_if(c.isNull()), F.lit(None).cast("bigint"), F.lit(None).cast("string"),
                             F.lit(None).cast("string"))
        figures = figures.toDF("rows", "nulls", "distinct", "min", "max").fillna(0, ["rows", "nulls"])
        part = figures.select(F.lit(table).alias("table"), F.lit(f.name).alias("column"), "rows", "nulls", "distinct", "min", "max")
        found = part if found is None else found.unionByName(part)
    return found


# Precision of the distinct-value sketches: 2 to this power counters, for an error of about 0.8 %.
SKETCH_BITS = 14


def day_statistics(df: DataFrame, part_col: str) -> DataFrame:
    """One row per day with figures of every other column that can be merged over days.

    ``n``, ``lo``, ``hi`` and ``s`` with the column's name hold its NULLs, least and greatest value,
    and a sketch of its distinct values; composite columns have only the first.
    """
    aggs = [F.count("*").alias("rows")]
    for f in df.schema.fields:
        if f.name != part_col:
            c = F.col(f"`{f.name}`")
            aggs.append(F.count_if(c.isNull()).alias(f"n_{f.name}"))
            if isinstance(f.dataType, SCALAR):
                aggs += [F.min(c).alias(f"lo_{f.name}"), F.max(c).alias(f"hi_{f.name}"),
                         # Sketches pass over empty text, so every value gets a character in front.
                         F.hll_sketch_agg(F.concat(F.lit("="), c.cast("string")), SKETCH_BITS).alias(f"s_{f.name}")]
    return df.groupBy(part_col).agg(*aggs)


def merged_statistics(days: DataFrame, table: str) -> DataFrame:
    """Statistics per column over all days of :func:`day_statistics`; ``distinct`` is an estimate."""
    names = [c[2:] for c in days.columns if c.startswith("n_")]
    types, aggs = {f.name: f.dataType for f in days.schema.fields}, [F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")]
    for i, name in enumerate(names):
        aggs.append(F.coalesce(F.sum(f"n_{name}"), F.lit(0)).alias(f"n{i}"))
        if f"lo_{name}" in types:
            aggs += [F.hll_sketch_estimate(F.hll_union_agg(f"s_{name}")).alias(f"d{i}"),
                     _render(F.min(f"lo_{name}"), types[f"lo_{name}"]).alias(f"lo{i}"),
                     _render(F.max(f"hi_{name}"), types[f"hi_{name}"]).alias(f"hi{i}")]
        else:
            aggs += [F.lit(None).cast("bigint").alias(f"d{i}"), *[F.lit(None).cast("string").alias(f"{e}{i}") for e in ("lo", "hi")]]
    stack = ", ".join(f"'{name}', n{i}, d{i}, lo{i}, hi{i}" for i, name in enumerate(names))
    return days.agg(*aggs).selectExpr(
        f"'{table}' AS table", "rows", f"stack({len(names)}, {stack}) AS (column, nulls, distinct, min, max)").select(
        "table", "column", "rows", "nulls", "distinct", "min", "max")


def analyze(spark: SparkSession, table: str) -> None:
    """Store table and column statistics in the catalog, where the cost-based optimizer reads them."""
    cols = [f.name for f in spark.table(table).schema.fields if isinstance(f.dataType, SCALAR)]
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR COLUMNS {', '.join(f'`{c}`' for c in cols)}")


def compact(df: DataFrame, part_col: str, sort_cols: Sequence[str]) -> DataFrame:
    """Rows laid out for few, large files per partition value, sorted within each file.

    The rebalance hint lets adaptive execution split a very large day into several
    target-sized files and merge small days, instead of one task per day.
    """
    return df.hint("rebalance", part_col).sortWithinPartitions(part_col, *sort_cols)
