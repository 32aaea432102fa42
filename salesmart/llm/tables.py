"""Reading the text tables, storing intermediate tables, and the fold a row belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import run_folder

# Rows are split into this many folds by the checksum of their id, to hold some out of training.
FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str, **options: int) -> DataFrame:
    """``df`` written once to the shared folder, with Spark's write ``options``, and read back.

    Later steps then start from the files: nothing upstream runs again, and a lost executor
    costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(column: str = "doc_id") -> Column:
    """Fold 0 to 4 of a row: the CRC-32 of its id as text, modulo five (a null id counts as '')."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % FOLDS
