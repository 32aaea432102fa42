"""A sink that merges each micro-batch of a stream into a keyed table.

Rows with the same key are combined by aggregates for which seeing a row twice changes nothing,
such as the least or greatest value. A replayed batch therefore leaves the table as it is, rows may
arrive in any order and however late, and the stream keeps no state of its own between batches.
Readers find one row per key and never go through past batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.sources import replica


@dataclass(frozen=True)
class MergeSink:
    """``foreachBatch`` writer into ``table``, which is partitioned by ``part_col``, one of the keys.

    ``merged`` names an aggregate for each other column. Only the partitions that a batch touches
    are read and rewritten; their list has to be short, such as days or months.
    """

    table: str
    keys: Sequence[str]
    merged: Mapping[str, Callable[[str], Column]]
    part_col: str

    def combined(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[how(column).alias(column) for column, how in self.merged.items()])

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if not replica.exists(spark, self.table):
            replica.create(spark, self.table, self.combined(batch), self.part_col)
            return
        with replica.staged(spark, self.table, self.combined(batch)) as rows:
            parts = [r[0] for r in rows.select(self.part_col).distinct().collect()]
            held = spark.table(self.table).filter(F.col(self.part_col).isin(parts))
            # Staged again, because a table can't be overwritten by a plan that reads it.
            with replica.staged(spark, self.table, self.combined(held.unionByName(rows))) as merged:
                replica.replace_partitions(spark, self.table, merged, self.part_col, parts)
