"""Tables whose whole content is switched at once.

The name that readers use is a view on one stored version of the table. A new version is written
beside the old one, and a single change of the view makes it current for all partitions. Whoever
reads meanwhile goes on reading the old files, which stay where they are. Writers find the
version to write to with :func:`behind`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

VERSION_PROPERTY = "salesmart.version"


def behind(spark: SparkSession, table: str) -> str:
    """The stored table that a name stands for: its current version, or itself if it is a plain table."""
    if not spark.catalog.tableExists(table):
        return table
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
    return properties.get(VERSION_PROPERTY, table)


def publish(spark: SparkSession, table: str, write: Callable[[str], None]) -> str:
    """Let ``write`` store a new version under the name it is given, then make it the content of ``table``.

    A plain table of that name becomes the first version; only then the name is missing for a
    moment. Changes made to the old version while the new one is written are lost, so nothing else
    may write meanwhile. Returns the name of the version.
    """
    current, version = behind(spark, table), f"{table}__{uuid.uuid4().hex[:12]}"
    write(version)
    if current == table and spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} RENAME TO {table}__{uuid.uuid4().hex[:12]}")
    spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ('{VERSION_PROPERTY}' = '{version}') AS SELECT * FROM {version}")
    return version
