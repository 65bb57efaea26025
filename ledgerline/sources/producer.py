"""User-written row producers as partitioned Spark data sources.

A producer is a Python function ``producer(part, parts)`` that yields the
rows (tuples) of slice ``part`` of ``parts``.  It runs on the executors
through the Python data source API, one task per slice, so nothing passes
through the driver.  Each resource carries its own schema, type hints and
disposition, and a source is a named group of resources.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ledgerline.operators.schema import apply_hints


@dataclass(frozen=True)
class Resource:
    """A named row producer with its schema (DDL), hints and disposition."""

    producer: Callable[[int, int], Iterator[tuple]]
    schema: str
    partitions: int = 1
    type_hints: dict[str, str] = field(default_factory=dict)
    disposition: str = "replace"


def producer_frame(spark: SparkSession, name: str, resource: Resource) -> DataFrame:
    """A DataFrame whose rows the producer yields on the executors."""
    produce, ddl, parts = resource.producer, resource.schema, resource.partitions
    format_name = f"producer_{name}"

    class _Reader(DataSourceReader):
        def partitions(self):
            return [InputPartition(i) for i in range(parts)]

        def read(self, partition):
            yield from produce(partition.value, parts)

    class _Source(DataSource):
        @classmethod
        def name(cls):
            return format_name

        def schema(self):
            return ddl

        def reader(self, schema):
            return _Reader()

    spark.dataSource.register(_Source)
    return spark.read.format(format_name).load()


def custom_source(spark: SparkSession, resources: dict[str, Resource]) -> dict[str, DataFrame]:
    """Every resource of a source as a typed DataFrame (hints applied)."""
    return {name: apply_hints(producer_frame(spark, name, r), r.type_hints)
            for name, r in resources.items()}
