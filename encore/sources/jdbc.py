"""Serving tables in a relational database: staged, all-or-nothing loads and sliced reads.

``export_staged`` appends a DataFrame to a target table through a staging
table. Spark's JDBC writer commits per partition, so a failed job can leave
some partitions behind; loading into staging first and then moving the rows
with one ``INSERT ... SELECT`` transaction on the driver's connection makes
the target change all at once or not at all. The staging table must start
empty and is left empty.

``read_sliced`` reads a table in parallel id ranges; the bounds come from the
table itself, and every row is read exactly once whatever the slice count.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_.]*$")


def _checked(name: str) -> str:
    if not IDENTIFIER.match(name):
        raise ValueError(f"not a plain table or column name: {name!r}")
    return name


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _count(conn, table: str) -> int:
    stmt = conn.createStatement()
    try:
        rs = stmt.executeQuery(f"SELECT COUNT(*) FROM {table}")
        rs.next()
        return int(rs.getLong(1))
    finally:
        stmt.close()


def export_staged(
    df: DataFrame,
    url: str,
    table: str,
    staging_table: str,
    properties: dict[str, str],
    batchsize: int = 10000,
    num_partitions: int | None = None,
) -> int:
    """Append ``df`` to ``table`` via ``staging_table``; returns the rows moved.

    Raises when staging is not empty, and on any failure while moving, after
    rolling the transaction back, so the target keeps its previous rows.
    """
    spark = df.sparkSession
    table, staging_table = _checked(table), _checked(staging_table)
    columns = ", ".join(_checked(c) for c in df.columns)
    conn = _connection(spark, url, properties)
    try:
        if _count(conn, staging_table):
            raise RuntimeError(f"staging table {staging_table} is not empty")
        try:
            out = df if num_partitions is None else df.repartition(num_partitions)
            out.write.mode("append").option("batchsize", batchsize).jdbc(url, staging_table, properties=properties)
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            try:
                moved = stmt.executeUpdate(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}")
                stmt.executeUpdate(f"DELETE FROM {staging_table}")
                conn.commit()
                return int(moved)
            except Exception:
                conn.rollback()
                raise
            finally:
                stmt.close()
        except Exception:
            # staging was empty before this load, so everything in it now came from this load
            conn.setAutoCommit(True)
            stmt = conn.createStatement()
            try:
                stmt.executeUpdate(f"DELETE FROM {staging_table}")
            finally:
                stmt.close()
            raise
    finally:
        conn.close()


def read_sliced(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    column: str = "id",
    num_partitions: int = 8,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``column``."""
    table, column = _checked(table), _checked(column)
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=properties)
        .select(F.col("lo").cast("long"), F.col("hi").cast("long"))
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=properties,
    )
