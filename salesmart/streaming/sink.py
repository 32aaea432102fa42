"""An idempotent, restartable sink for update-mode streaming aggregates.

Each micro-batch's updated rows are written to their own ``epoch=<batch id>`` folder with
overwrite, so replaying a batch after a failure rewrites the same folder with the same rows
and changes nothing. The checkpoint makes a restarted query resume after the last
committed batch. Readers take, per key, the row of the latest epoch, which in update mode
is the key's current value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def table_stream(spark: SparkSession, folder: str, name: str, schema: str, files_per_trigger: int | None = None):
    """Stream table ``name`` landing in ``folder`` as ``name.parquet`` and ``name-*.parquet``, files or folders of files."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{.parquet,-*.parquet}}")


class EpochSink:
    """``foreachBatch`` writer of each micro-batch into ``{root}/epoch=<id>``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/epoch={epoch_id:012d}")


def run_update_stream(agg: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start an update-mode query writing through :class:`EpochSink`; drains the backlog when ``available_now``."""
    w = agg.writeStream.outputMode("update").foreachBatch(EpochSink(root)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def current(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest epoch."""
    df = spark.read.parquet(root)
    cols = [c for c in df.columns if c not in keys and c != "epoch"]
    pick = F.max(F.struct(F.col("epoch"), *[F.col(c) for c in cols])).alias("__r")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"__r.{c}").alias(c) for c in cols])
