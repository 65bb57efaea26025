"""Reading a whole source database: every table, with its reflected schema.

Two kinds of source are supported.  A JDBC database is read table by table in
parallel partitions: the key's bounds come from one small query, and Spark
splits the key range into ``num_partitions`` ranges read concurrently by the
executors.  A folder of Parquet tables (one per table) is read with the
declared schema where one is known; its partitions are file splits.  Either
way only table names, bounds and schemas pass through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.schemas import KEYS


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC database: URL, connection properties and an optional schema name."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    schema: str | None = None
    num_partitions: int = 8
    fetch_size: int = 10_000


@dataclass(frozen=True)
class ParquetSource:
    """A folder holding one ``<table>.parquet`` per table."""

    folder: str
    prefix: str = ""


def _jdbc_tables(spark: SparkSession, source: JdbcSource) -> list[str]:
    """Table names from the database's own metadata (read on the driver)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in source.properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(source.url, props)
    try:
        rs = conn.getMetaData().getTables(None, source.schema, "%", ["TABLE"])
        names = []
        while rs.next():
            names.append(rs.getString("TABLE_NAME"))
        return sorted(names)
    finally:
        conn.close()


def scan_jdbc_table(spark: SparkSession, source: JdbcSource, table: str,
                    key: str | None = None, query: str | None = None) -> DataFrame:
    """One table (or a hand-written query) read in parallel key ranges.

    A query is wrapped as ``(query) q`` so it can be partitioned too.  With no
    integer key the table is read as one partition.
    """
    qualified = f"{source.schema}.{table}" if source.schema and not query else table
    target = f"({query}) q" if query else qualified
    props = dict(source.properties, fetchsize=str(source.fetch_size))
    if not key:
        return spark.read.jdbc(source.url, target, properties=props)
    bounds = spark.read.jdbc(
        source.url, f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {target}) b",
        properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(source.url, target, properties=props)
    return spark.read.jdbc(source.url, target, column=key, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1,
                           numPartitions=source.num_partitions, properties=props)


def scan_query(spark: SparkSession, source: JdbcSource | ParquetSource, sql: str,
               key: str | None = None) -> DataFrame:
    """The result of a hand-written query against the source.

    For JDBC the query runs in the database (so a ``LIMIT`` or ``count`` is
    pushed there) and may be read in key ranges; for a Parquet folder it runs
    in Spark SQL over the source's tables registered as temporary views.
    """
    if isinstance(source, JdbcSource):
        return scan_jdbc_table(spark, source, "q", key, query=sql)
    for name, df in scan_database(spark, source).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def _parquet_tables(spark: SparkSession, source: ParquetSource) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(source.folder)
    names = []
    for status in path.getFileSystem(conf).listStatus(path):
        name = status.getPath().getName()
        if name.endswith(".parquet") and name.startswith(source.prefix):
            names.append(name[: -len(".parquet")])
    return sorted(names)


def scan_database(spark: SparkSession, source: JdbcSource | ParquetSource,
                  names: list[str] | None = None,
                  keys: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Every table of the source (or only ``names``), as lazy DataFrames.

    Unknown names are ignored.  Tables are not read until used, so unused
    tables cost nothing.
    """
    keys = keys or KEYS
    if isinstance(source, JdbcSource):
        available = _jdbc_tables(spark, source)
        chosen = [n for n in (names or available) if n in available]
        return {n: scan_jdbc_table(spark, source, n, (keys.get(n) or [None])[0]) for n in chosen}
    available = _parquet_tables(spark, source)
    chosen = [n for n in (names or available) if n in available]
    out = {}
    for n in chosen:
        # The files' own schema, so that columns new at the source come along.
        out[n] = spark.read.parquet(f"{source.folder.rstrip('/')}/{n}.parquet")
    return out


def scan_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: its columns, how many partitions the scan splits into, its rows."""
    frames = []
    for name, df in tables.items():
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(len(df.columns)).alias("column_count"),
            F.lit(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields))
            .alias("columns"),
            F.lit(df.rdd.getNumPartitions()).alias("partitions"), "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def scan_database_partitioned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the source tables of a folder as the source database and report them."""
    return scan_report(scan_database(spark, ParquetSource(tables_dir, prefix="src_")))
