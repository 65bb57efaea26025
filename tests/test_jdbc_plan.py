"""The JDBC read plan: bounds query first, then a partitioned read by key ranges.

No database is started: the reader's ``jdbc`` call is replaced by a recorder
that answers with small made-up frames.
"""

from __future__ import annotations

from pyspark.sql.readwriter import DataFrameReader

from ledgerline.sources import database


def test_partitioned_read_and_query_wrapping(spark, monkeypatch):
    calls = []

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None,
                  numPartitions=None, predicates=None, properties=None):
        calls.append(dict(url=url, table=table, column=column, lower=lowerBound,
                          upper=upperBound, parts=numPartitions, props=dict(properties or {})))
        if "min(" in table:
            return spark.createDataFrame([(5, 104)], "lo bigint, hi bigint")
        return spark.createDataFrame([(1, "x")], "id bigint, v string")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    source = database.JdbcSource("jdbc:test://db", {"user": "u"}, schema="public",
                                 num_partitions=6)
    database.scan_jdbc_table(spark, source, "table_data", key="id")
    bounds, read = calls
    assert bounds["table"] == "(SELECT min(id) AS lo, max(id) AS hi FROM public.table_data) b"
    assert (read["table"], read["column"], read["lower"], read["upper"], read["parts"]) == \
        ("public.table_data", "id", 5, 105, 6)
    assert read["props"]["fetchsize"] == "10000" and read["props"]["user"] == "u"

    calls.clear()
    database.scan_query(spark, source, "SELECT * FROM dict1_data LIMIT 3")
    assert calls[0]["table"] == "(SELECT * FROM dict1_data LIMIT 3) q" and calls[0]["column"] is None
