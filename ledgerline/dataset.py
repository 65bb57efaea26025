"""A stage dataset: Parquet tables in a shared folder, committed by a ledger.

Layout under ``root``:

  _loads/<load>-<tag>/          the ledger: one row per load and status
  _claims/<load>                an empty file for each load id in use
  <table>/base                  appends made on top of an adopted table
  <table>/g<load>-<tag>/        a table written in full by a replace, upsert,
                                type-2 or truncate load

Tables that carry ``_load_id`` are partitioned by it, so an append adds one
partition and readers joining to the ledger prune partitions of unfinished
loads.  A full rewrite always goes to a fresh folder, never over the one being
read; the ledger row of the load names that folder.

A load writes all its table data first and then one ledger row of status 0,
which lists the tables it touched.  That single row is the commit point: a
table written in full becomes current only when its row exists, and views
ignore appended rows of loads without one.  It also keeps each
table's cursor after the load (NULL when unset), which is how a full refresh
or a truncate resets it.

Load ids are exclusive: a load claims its id by creating a file under
``_claims/`` that must not exist yet, so loads started together get two ids.

A withdrawn load keeps its partition, but a ledger row names it and no reader of
this dataset sees its rows; the next full write of the table leaves them out.

An existing stage (tables and ledger written elsewhere) can be adopted as the
base; the dataset then reads base rows plus its own.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.core import row_hash
from ledgerline.sources.schemas import LOAD_LOG

LEDGER = T.StructType(LOAD_LOG.fields + [T.StructField("tables", T.ArrayType(T.StructType([
    T.StructField("table_name", T.StringType(), True),
    T.StructField("disposition", T.StringType(), True),
    T.StructField("location", T.StringType(), True),
    T.StructField("row_count", T.LongType(), True),
    T.StructField("cursor_value", T.TimestampNTZType(), True),
    T.StructField("withdrawn_load_id", T.LongType(), True),
])), True)])

# Dispositions whose ledger row names a folder holding the whole table.
FULL_WRITES = ("replace", "merge", "scd2", "truncate")


@dataclass
class TableWrite:
    """What one load did to one table, as listed in its ledger row.

    ``rows_taken`` from the source is for the caller; the ledger doesn't keep it.
    """

    table_name: str
    disposition: str
    location: str | None
    row_count: int
    cursor_value: dt.datetime | None = None
    withdrawn_load_id: int | None = None
    rows_taken: int | None = None


def spread_by_load(df: DataFrame) -> DataFrame:
    """Range-partition rows that carry many load ids before a partitioned write.

    Ranges over ``(_load_id, <next column>)`` keep each task to a few load
    ids, so the files written stay near tasks + load ids instead of tasks x
    load ids, while one large load still spreads over several tasks.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    second = next(c for c in df.columns if c != "_load_id")
    return df.repartitionByRange(parts, "_load_id", second)


def row_ids(load_id: int, columns: list[str]) -> F.Column:
    """A 14-character row id from the load id and the row's values.

    Exact copies in one batch get the same id, so they read as copies.
    """
    digest = F.sha2(F.concat(F.lit(f"{load_id}:"), row_hash(columns)), 256)
    return F.substring(F.base64(F.unhex(digest)), 1, 14)


class StageDataset:
    """Stage tables under ``root`` and the ledger that commits them."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType],
                 schema_name: str = "stage", schema_version: str = "v1",
                 base_tables: dict[str, DataFrame] | None = None,
                 base_ledger: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.schema_name = schema_name
        self.schema_version = schema_version
        self.base_tables = dict(base_tables or {})
        self.base_ledger = base_ledger
        self._rows_cache: list | None = None
        self._claims: set[int] = set()

    # ----------------------------------------------------------------- ledger
    @property
    def ledger_path(self) -> str:
        return f"{self.root}/_loads"

    def _exists(self, path: str) -> bool:
        """Whether a folder exists, asked of the Hadoop file system."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return bool(hpath.getFileSystem(conf).exists(hpath))

    def _own_ledger(self) -> DataFrame | None:
        if not self._exists(self.ledger_path):
            return None
        return (self.spark.read.schema(LEDGER).option("recursiveFileLookup", "true")
                .parquet(self.ledger_path))

    def _own_rows(self) -> list:
        """What this dataset's committed loads did to each table, newest first.

        One row per load and table, so this is metadata of the size of the
        load history; it is read once and re-read after each ledger write.
        """
        if self._rows_cache is None:
            own = self._own_ledger()
            self._rows_cache = [] if own is None else (
                own.where(F.col("status") == 0)
                .select("load_id", "inserted_at", F.inline_outer("tables"))
                .orderBy(F.col("inserted_at").desc(), F.col("load_id").desc()).collect())
        return self._rows_cache

    def committed_load_ids(self) -> set[int]:
        """Ids of the loads this dataset committed."""
        return {int(r["load_id"]) for r in self._own_rows()}

    def ledger(self) -> DataFrame:
        """The full ledger in the five ledger columns: base rows plus own rows."""
        cols = LOAD_LOG.fieldNames()
        parts = []
        if self.base_ledger is not None:
            parts.append(self.base_ledger.select(*cols))
        own = self._own_ledger()
        if own is not None:
            parts.append(own.select(*cols))
        if not parts:
            return self.spark.createDataFrame([], LOAD_LOG)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def committed_writes(self, table: str) -> list:
        """The ledger's rows for a table, newest first."""
        return [r for r in self._own_rows() if r["table_name"] == table]

    def withdrawn_loads(self, table: str) -> set[int]:
        """Ids of the loads whose rows were taken back from a table."""
        return {int(r["withdrawn_load_id"]) for r in self._own_rows()
                if r["table_name"] == table and r["withdrawn_load_id"] is not None}

    def _latest_own_row(self, table: str, dispositions: tuple[str, ...] | None = None):
        """The newest committed own ledger row for a table."""
        for row in self._own_rows():
            if row["table_name"] == table and (not dispositions or row["disposition"] in dispositions):
                return row
        return None

    # ----------------------------------------------------------------- tables
    def _base_folder(self, table: str) -> str:
        return f"{self.root}/{table}/base"

    def current_folder(self, table: str) -> str:
        """Folder of the table's current generation (appends go there)."""
        row = self._latest_own_row(table, FULL_WRITES)
        return row["location"] if row is not None else self._base_folder(table)

    def _read_folder(self, table: str, folder: str) -> DataFrame | None:
        if not self._exists(folder):
            return None
        return (self.spark.read.schema(self.schemas[table]).option("basePath", folder)
                .parquet(folder))

    def table(self, table: str) -> DataFrame:
        """All rows of a table, committed or not (readers filter by the ledger)."""
        schema = self.schemas[table]
        folder = self.current_folder(table)
        parts = []
        if folder == self._base_folder(table) and table in self.base_tables:
            parts.append(self.base_tables[table].select(*schema.fieldNames()))
        own = self._read_folder(table, folder)
        if own is not None:
            parts.append(own.select(*schema.fieldNames()))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        withdrawn = self.withdrawn_loads(table)
        if withdrawn:
            out = out.where(F.col("_load_id").isNull() | ~F.col("_load_id").isin(withdrawn))
        return out

    def last_full_write(self, table: str) -> dt.datetime | None:
        """When this dataset last wrote the table in full, if ever."""
        row = self._latest_own_row(table, FULL_WRITES)
        return None if row is None else row["inserted_at"]

    def cursor(self, table: str, derived=None):
        """The table's cursor: kept in the ledger, or derived for an adopted stage.

        When the dataset has recorded a load for the table, the cursor is the
        value its newest committed ledger row kept (NULL after a refresh or
        truncate).  Otherwise ``derived()`` computes it from the adopted rows.
        """
        row = self._latest_own_row(table)
        if row is not None:
            return row["cursor_value"]
        return derived() if derived is not None else None

    # ----------------------------------------------------------------- writes
    def _partitioned(self, table: str) -> bool:
        return "_load_id" in self.schemas[table].fieldNames()

    def append(self, table: str, df: DataFrame, load_id: int,
               cursor: str | None = None) -> tuple[str, int, object]:
        """Add ``df`` as load ``load_id``'s partition of the current generation.

        Rewriting only that partition makes a retried load idempotent.
        Returns the folder, the rows written and the greatest ``cursor`` value
        written, both observed during the write.
        """
        schema = self.schemas[table]
        folder = self.current_folder(table)
        data = self._stamp(table, df, load_id)
        obs = Observation(f"append_{table}_{uuid.uuid4().hex[:6]}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if cursor:
            metrics.append(F.max(cursor).alias("cursor"))
        data = data.observe(obs, *metrics)
        if self._partitioned(table):
            target = f"{folder}/_load_id={int(load_id)}"
            data.select(*[c for c in schema.fieldNames() if c != "_load_id"]) \
                .write.mode("overwrite").parquet(target)
        else:
            data.select(*schema.fieldNames()).write.mode("append").parquet(folder)
        try:
            got = obs.get
        except Exception:  # no metrics arrive when the written frame had no partitions
            back = self._read_folder(table, folder)
            if back is None or "_load_id" not in back.columns:
                return folder, 0, None
            mine = back.where(F.col("_load_id") == int(load_id))
            agg = mine.agg(F.count(F.lit(1)).alias("rows"),
                           *([F.max(cursor).alias("cursor")] if cursor else [])).first()
            got = agg.asDict()
        return folder, int(got.get("rows", 0) or 0), got.get("cursor")

    def write_full(self, table: str, df: DataFrame, load_id: int,
                   stamp: bool = True) -> tuple[str, int]:
        """Write the whole table to a fresh folder; it becomes current on commit."""
        schema = self.schemas[table]
        folder = f"{self.root}/{table}/g{int(load_id)}-{uuid.uuid4().hex[:8]}"
        data = (self._stamp(table, df, load_id) if stamp else df).select(*schema.fieldNames())
        if self._partitioned(table) and not stamp:
            data = spread_by_load(data)
        obs = Observation(f"full_{table}_{uuid.uuid4().hex[:6]}")
        data = data.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = data.write.mode("errorifexists")
        if self._partitioned(table):
            writer = writer.partitionBy("_load_id")
        writer.parquet(folder)
        # An empty write may leave no data file; the declared schema still reads it.
        return folder, self._observed_rows(obs, table, folder)

    def _observed_rows(self, obs: Observation, table: str, folder: str) -> int:
        """Rows written, as observed during the write; counted back if no task ran."""
        try:
            return int(obs.get.get("rows", 0))
        except Exception:  # no metrics arrive when the written frame had no partitions
            back = self._read_folder(table, folder)
            return 0 if back is None else back.count()

    def _stamp(self, table: str, df: DataFrame, load_id: int) -> DataFrame:
        """Add ``_load_id`` and ``_row_id`` where the table has them and the batch not."""
        names = self.schemas[table].fieldNames()
        out = df
        if "_load_id" in names and "_load_id" not in df.columns:
            out = out.withColumn("_load_id", F.lit(int(load_id)).cast("bigint"))
        if "_row_id" in names and "_row_id" not in df.columns:
            business = [c for c in df.columns if not c.startswith("_")]
            out = out.withColumn("_row_id", row_ids(load_id, business))
        for field in self.schemas[table].fields:
            if field.name not in out.columns:
                out = out.withColumn(field.name, F.lit(None).cast(field.dataType))
        return out.select(*[F.col(f.name).cast(f.dataType) for f in self.schemas[table].fields])

    # ------------------------------------------------------------ commit
    def _claim(self, load_id: int) -> bool:
        """Create the id's file; False if another load did so before."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_claims/{int(load_id)}")
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        files.mkdirs(path.getParent())
        if files.getScheme() == "file":  # whose Hadoop client doesn't create files atomically
            created = jvm.java.io.File(path.toUri().getPath()).createNewFile()
        else:
            try:
                files.create(path, False).close()
                created = True
            except Py4JJavaError:
                if not files.exists(path):
                    raise
                created = False
        if created:
            self._claims.add(int(load_id))
        return created

    def next_load(self, at: dt.datetime, least_id: int = 1) -> tuple[int, dt.datetime]:
        """Claim the next free load id, and a time after that of every earlier load."""
        last = self.ledger().agg(F.max("load_id"), F.max("inserted_at")).first()
        load_id = max(int(least_id), int(last[0] or 0) + 1)
        while not self._claim(load_id):
            load_id += 1
        return load_id, at if last[1] is None else max(at, last[1] + dt.timedelta(microseconds=1))

    def begin(self, load_id: int, at: dt.datetime) -> None:
        """Record that a load started (status 1), under an id that no other load uses."""
        if int(load_id) not in self._claims and not self._claim(load_id):
            raise ValueError(f"load id {load_id} is in use; next_load gives a free one")
        self._write_ledger(load_id, 1, at, [])

    def commit(self, load_id: int, at: dt.datetime, writes: list[TableWrite]) -> None:
        """Write the load's one status 0 row, with every table it touched."""
        self._write_ledger(load_id, 0, at, writes)

    def _write_ledger(self, load_id: int, status: int, at: dt.datetime,
                      writes: list[TableWrite]) -> None:
        # Timestamps travel as text so that no local time zone is applied.
        tables = [(w.table_name, w.disposition, w.location, w.row_count, text_of(w.cursor_value),
                   w.withdrawn_load_id)
                  for w in writes]
        frame = self.spark.createDataFrame(
            [(int(load_id), self.schema_name, status, text_of(at), self.schema_version, tables)],
            "load_id bigint, schema_name string, status int, inserted_at string, "
            "schema_version_hash string, tables array<struct<table_name: string, "
            "disposition: string, location: string, row_count: bigint, cursor_value: string, "
            "withdrawn_load_id: bigint>>")
        frame = frame.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER.fields])
        # A folder of its own, since writes into one folder at a time clear each other's files.
        frame.coalesce(1).write.parquet(f"{self.ledger_path}/{int(load_id)}-{uuid.uuid4().hex[:8]}")
        self._rows_cache = None


def text_of(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    return str(value)
