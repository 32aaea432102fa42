"""Data-quality jobs over the change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import quality as ops
from salesmart.session import run_database
from salesmart.sources.tables import Tables

CHANGE_FEEDS = ("stores", "shop_orders", "order_lines", "visit_items")


def duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeats and superseded versions per change-feed table."""
    t = Tables(spark, folder)
    return ops.duplicate_row_report({name: getattr(t, name) for name in CHANGE_FEEDS})


def customer_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The customer change feed collapsed to one current row per customer."""
    return ops.customer_current_state(Tables(spark, folder).stores)


def order_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The order header change feed collapsed to one current row per order."""
    return ops.order_current_state(Tables(spark, folder).shop_orders)


def order_intake_validation(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Order header versions that break an intake rule, with the first rule broken.

    The versions are checked once, into ``checked_orders`` partitioned by the outcome; the view
    ``accepted_orders`` hands the passing ones on and ``rejected_orders`` is the quarantine.
    """
    db = database or run_database(spark, "intake")
    t = Tables(spark, folder)
    checked = ops.validate_orders(t.shop_orders, t.stores).withColumn("accepted", F.col("reason").isNull())
    checked.write.mode("overwrite").partitionBy("accepted").saveAsTable(f"{db}.checked_orders")
    columns = ", ".join(t.shop_orders.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {db}.accepted_orders AS SELECT {columns} FROM {db}.checked_orders WHERE accepted")
    spark.sql(f"CREATE OR REPLACE VIEW {db}.rejected_orders AS SELECT {columns}, reason FROM {db}.checked_orders "
              "WHERE NOT accepted")
    return spark.table(f"{db}.rejected_orders").select("id", "updated_at", "reason")


def delivery_location_extract(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Courier coordinates parsed from receipt JSON, with a validity flag.

    Receipts without readable coordinates go to the table ``unreadable_locations`` with their text.
    """
    db = database or run_database(spark, "intake")
    found = ops.delivery_locations(Tables(spark, folder).delivery_receipts)
    found.filter(~F.col("valid")).select("id", "location_detail").write.mode("overwrite").saveAsTable(
        f"{db}.unreadable_locations")
    return found.select("id", "lng", "lat", "valid")
