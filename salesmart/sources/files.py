"""File sources: the branch fleet CSV and stored Spark SQL with bound window parameters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Header of the branch fleet sheet and the column name each header becomes, in sheet order.
FLEET_CSV_COLUMNS = {
    "分子公司": "subsidiary",
    "大区": "region",
    "营业部": "branch",
    "两轮车": "two_wheelers",
    "平板三轮车": "flatbed_trikes",
    "普通三轮车": "standard_trikes",
    "面包车": "vans",
    "总车辆数(默认1辆车跑客户用)": "total_vehicles",
    "部门人数": "headcount",
    "滚动产值": "rolling_revenue",
}
FLEET_CSV_TYPES = {"subsidiary": "string", "region": "string", "branch": "string", "rolling_revenue": "bigint"}


def read_fleet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed UTF-8 fleet sheets with a declared schema; columns get English names."""
    schema = ", ".join(f"`{h}` {FLEET_CSV_TYPES.get(n, 'int')}" for h, n in FLEET_CSV_COLUMNS.items())
    df = spark.read.option("header", True).option("encoding", "UTF-8").schema(schema).csv(path)
    return df.select(*[F.col(f"`{h}`").alias(n) for h, n in FLEET_CSV_COLUMNS.items()])


def sheet_as_branches(sheet: DataFrame) -> DataFrame:
    """Give a fleet sheet the branch-master columns the fleet jobs read.

    Branch ids hash the branch name and subsidiary ids hash the subsidiary name, so no
    global numbering pass is needed.
    """
    return sheet.select(F.xxhash64("subsidiary", "region", "branch").alias("id"),
                        F.xxhash64("subsidiary").alias("sub_id"), "two_wheelers", "flatbed_trikes",
                        "standard_trikes", "vans", "rolling_revenue")


def run_sql_file(spark: SparkSession, path: str, params: Mapping[str, object] | None = None) -> DataFrame:
    """Run a stored Spark SQL query, binding named markers such as ``:start_date`` as literals.

    Values are bound as typed parameters, never pasted into the text.
    """
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    return spark.sql(text, args=dict(params or {}))


def read_captured_output(spark: SparkSession, path: str, pattern: str = "*.log") -> DataFrame:
    """Captured job output files as one row per line: (run_id, job, exit_code, line_no, line).

    A file holds one run: ``<job>/<run_id>.log``. Bytes that are not valid UTF-8 are
    replaced rather than failing the read, and Windows line ends are accepted. A large file is
    read by several tasks, a block each; lines are numbered within their block, after as many
    as the blocks before it hold.
    """
    # Carriage returns alone don't end a line: progress bars use them.
    files = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    lines = files.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                         F.monotonically_increasing_id().alias("place"),
                         F.regexp_replace(F.make_valid_utf8("value"), "\r$", "").alias("line"))
    blocks = lines.groupBy("path", "block").agg(F.count("*").alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.select("path", "block", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("path", "block").orderBy("place"))
    numbered = lines.withColumn("within", within).join(starts, ["path", "block"])
    return numbered.select(
        F.regexp_extract("path", r"([^/]+)\.[^./]+$", 1).try_cast("bigint").alias("run_id"),
        F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("job"), F.lit(None).cast("int").alias("exit_code"),
        (F.col("before") + F.col("within")).cast("int").alias("line_no"), "line")
