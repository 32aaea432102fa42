"""Declared schemas of the operational extracts and a reader that applies them.

Every input is read with its schema stated up front, so a changed extract fails loudly
instead of being silently re-inferred, and the Parquet reader can prune columns and push
filters down from the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TAG = "struct<tag_id:bigint,tag_name:string,type_id:bigint,type_name:string>"

SCHEMAS: dict[str, str] = {
    "branches": (
        "id bigint, name string, sub_id bigint, sub_name string, regional_id bigint, regional_name string, "
        "lng double, lat double, two_wheelers int, flatbed_trikes int, standard_trikes int, vans int, "
        "total_vehicles int, headcount int, rolling_revenue bigint, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "products": (
        "id bigint, name string, ud string, weight decimal(10,4), first_cate_id bigint, cate_name string, "
        "list_cost decimal(10,2), created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "employees": (
        "id bigint, name string, dc_id bigint, sub_id bigint, status string, role_ids array<bigint>, phone string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "stores": (
        "id bigint, name string, dc_id bigint, serviceman_id bigint, old_serviceman_id bigint, registrant_id bigint, "
        "level string, enable int, status string, flow_type string, business_type string, lng double, lat double, "
        f"deliver_bonus decimal(10,2), tags array<{TAG}>, activated_at timestamp_ntz, lock_time timestamp_ntz, "
        "transfer_deal_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "shop_orders": (
        "id bigint, store_id bigint, dc_id bigint, site_id bigint, serviceman_id bigint, delivery_receipt_id bigint, "
        "status string, money decimal(12,2), settlement_time timestamp_ntz, delivery_time timestamp_ntz, "
        "receive_time string, note string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "order_lines": (
        "id bigint, parent_id bigint, product_id bigint, un decimal(12,4), quantity decimal(12,4), "
        "real_ud_quantity decimal(12,4), unit_price decimal(10,4), real_unit_price decimal(10,4), "
        "unit_cost decimal(10,4), deposit decimal(10,2), sorter bigint, sort_time timestamp_ntz, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "order_returns": (
        "id bigint, order_id bigint, item_id bigint, product_id bigint, store_id bigint, dc_id bigint, "
        "ud_quantity decimal(12,4), unit_price decimal(10,4), unit_cost decimal(10,4), money decimal(12,2), "
        "deposit decimal(10,2), deposit_quantity decimal(12,4), status string, note string, "
        "settlement_time timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "delivery_receipts": (
        "id bigint, store_id bigint, dc_id bigint, deliveryman_id bigint, distance int, deliver_bonus decimal(10,2), "
        "location_detail string, claim_time timestamp_ntz, delivery_start timestamp_ntz, delivery_end timestamp_ntz, "
        "outbound_time timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "visit_items": (
        "id bigint, parent_id bigint, target_id bigint, visitor bigint, visit_time timestamp_ntz, content string, "
        "is_abnormal int, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "followups": (
        "id bigint, obj_id bigint, obj_type string, principal_id bigint, link_type string, link_time timestamp_ntz, "
        "content string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "roles": "id bigint, name string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "price_lists": "id bigint, store_id bigint, status string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "price_list_items": (
        "id bigint, parent_id bigint, product_id bigint, price decimal(10,4), created_at timestamp_ntz, "
        "updated_at timestamp_ntz"
    ),
    "api_pages": (
        "page_id bigint, endpoint string, query_key string, scope string, page_no int, fetched_at timestamp_ntz, "
        "body string"
    ),
    "job_logs": "run_id bigint, job string, exit_code int, line_no int, line string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the extracts of one folder: ``Tables(spark, folder).shop_orders``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
