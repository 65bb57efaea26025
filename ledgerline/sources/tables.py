"""Read the package's tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema, if any."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d)["src_facts"]``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    def present(self, *names: str) -> dict[str, DataFrame]:
        """Those of the named tables that the folder holds."""
        found = {}
        for name in names:
            try:
                found[name] = self[name]
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
        return found

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)
