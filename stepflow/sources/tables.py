"""Stored tables: write-once materialization, atomic replacement, read-back.

Every write goes to a fresh directory (one per attempt) and the catalog entry
is created or re-pointed only after the data is complete. A reader therefore
sees either the old table or the new one, never a partly written one, and a
write that stopped half-way leaves only an unreferenced directory behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class TableExists(RuntimeError):
    """The destination table or namespace is already there."""


def quote(name: str) -> str:
    """Backquote each part of a dotted table or namespace name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def namespace_exists(spark: SparkSession, namespace: str) -> bool:
    return spark.catalog.databaseExists(namespace)


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create a namespace; fail if it exists."""
    if namespace_exists(spark, namespace):
        raise TableExists(f"namespace {namespace} already exists")
    clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE {quote(namespace)}{clause}")


def namespace_location(spark: SparkSession, namespace: str) -> str:
    rows = spark.sql(f"DESCRIBE NAMESPACE EXTENDED {quote(namespace)}").collect()
    info = {r[0]: r[1] for r in rows}
    return info["Location"].rstrip("/")


def attempt_path(spark: SparkSession, name: str) -> str:
    """A fresh directory for one write attempt of table ``name``."""
    namespace, _, table = name.rpartition(".")
    base = namespace_location(spark, namespace) if namespace else spark.conf.get("spark.sql.warehouse.dir")
    return f"{base}/{table}/attempt-{uuid.uuid4().hex}"


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as table ``name`` and return the stored rows.

    Fails, leaving everything unchanged, when the table already exists. The
    data lands in a fresh directory first; the catalog entry appears only once
    it is complete.
    """
    spark = df.sparkSession
    if table_exists(spark, name):
        raise TableExists(f"table {name} already exists")
    path = attempt_path(spark, name)
    df.write.mode("errorifexists").format("parquet").option("path", path).saveAsTable(name)
    return spark.table(name)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the new content of table ``name`` (created if absent).

    The new rows are written to a fresh directory; the table is then
    re-pointed to it in one catalog operation, so readers never see a partial
    table. ``df`` may read the table it replaces.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        return materialize_table(df, name)
    path = attempt_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def preview_table(spark: SparkSession, name: str, n: int = 1000) -> DataFrame:
    """Up to ``n`` arbitrary rows of a stored table."""
    return spark.table(name).limit(n)


def set_table_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {quote(name)} SET TBLPROPERTIES ('{key}' = '{value}')")


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    for row in spark.sql(f"SHOW TBLPROPERTIES {quote(name)}").collect():
        if row[0] == key:
            return row[1]
    return None


def _partitions(spark: SparkSession, name: str, column: str) -> set[str]:
    rows = spark.sql(f"SHOW PARTITIONS {quote(name)}").collect()
    prefix = f"{column}="
    return {r[0][len(prefix):] for r in rows if r[0].startswith(prefix)}


def materialize_partitioned(df: DataFrame, name: str, column: str) -> DataFrame:
    """Store ``df`` as a new table partitioned by ``column``; fail if it exists."""
    spark = df.sparkSession
    if table_exists(spark, name):
        raise TableExists(f"table {name} already exists")
    path = attempt_path(spark, name)
    df.write.mode("errorifexists").format("parquet").partitionBy(column).option("path", path).saveAsTable(name)
    return spark.table(name)


def replace_partitions(df: DataFrame, name: str, column: str, values) -> None:
    """Make partitions ``values`` of table ``name`` hold exactly the rows of ``df``.

    ``df`` must only hold rows whose ``column`` is in ``values``. The rows are
    written to a fresh directory first; each partition is then re-pointed (or
    added, or dropped when it has no rows left) in its own catalog operation,
    so a reader sees every partition either before or after the change. Other
    partitions are not touched. ``df`` may read the table it updates.
    """
    spark = df.sparkSession
    path = attempt_path(spark, name)
    df.write.mode("errorifexists").partitionBy(column).parquet(path)
    written = spark.read.schema(df.schema).parquet(path).select(column).distinct().collect()
    present = {str(r[0]) for r in written}
    existing = _partitions(spark, name, column)
    for value in sorted({str(v) for v in values}):
        spec = f"{column}={value}"
        location = f"{path}/{spec}"
        if value in present and value in existing:
            spark.sql(f"ALTER TABLE {quote(name)} PARTITION ({spec}) SET LOCATION '{location}'")
        elif value in present:
            spark.sql(f"ALTER TABLE {quote(name)} ADD PARTITION ({spec}) LOCATION '{location}'")
        elif value in existing:
            spark.sql(f"ALTER TABLE {quote(name)} DROP PARTITION ({spec})")
    spark.catalog.refreshTable(name)
