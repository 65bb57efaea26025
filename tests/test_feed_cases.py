"""Producer messages with every kind of dirt, checked field by field.

All messages here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from ledgerline.plans import feed
from ledgerline.sources.schemas import RAW_FEED

AT = dt.datetime(2026, 3, 2, 8, 0, 0)

MESSAGES = [
    (1, "facts", '{"id": 7, "dict1_id": "12", "dict2_id": 3, "comments": "caf\\u00e9", '
                 '"created": "2026-03-01T10:00:00.123456", "modified": null}'),
    (2, "facts", '  \n{"id":"8","comments":"x","created":"2026-03-01T10:00:00"}\t'),
    (3, "facts", '{"id": 7, "dict1_id": "12", "dict2_id": 3, "comments": "caf\\u00e9", '
                 '"created": "2026-03-01T10:00:00.123456", "modified": null}'),   # resend of 1
    (4, "facts", '{"id": 9, "dict1_id": 1.5, "dict2_id": "abc", "comments": 42, '
                 '"created": "not a time", "source_note": "n1"}'),
    (5, "facts", '{"dict1_id": 1}'),                  # no key
    (6, "facts", '{"id": null}'),                     # null key
    (7, "facts", '{"id": "-3"}'),                     # not a digit string
    (8, "facts", '{"id": 12.5}'),                     # not whole
    (9, "facts", '{"id": 10, "comments": "cut'),      # cut off
    (10, "facts", '[1, 2]'),                          # not an object
    (11, "dict1", '{"dict_id": "005", "dict_value": " Spaced  ", "modified": null}'),
    (12, "dict2", '{"dict_id": 4, "dict_value": "Ünïcode"}'),
]


def test_feed_tables_parse_validate_and_dedupe(spark):
    raw = spark.createDataFrame([(s, r, AT, p) for s, r, p in MESSAGES], RAW_FEED)
    tables, quarantine = feed.feed_tables(raw)
    facts = {r["seq"]: r.asDict() for r in tables["facts"].collect()}
    assert sorted(facts) == [1, 2, 4]
    assert facts[1]["id"] == 7 and facts[1]["dict1_id"] == 12 and facts[1]["comments"] == "café"
    assert facts[1]["created"] == dt.datetime(2026, 3, 1, 10, 0, 0, 123456)
    assert facts[1]["modified"] is None
    assert facts[2]["id"] == 8 and facts[2]["dict1_id"] is None
    assert facts[4]["dict1_id"] is None and facts[4]["dict2_id"] is None
    assert facts[4]["comments"] == "42" and facts[4]["created"] is None
    assert facts[4]["source_note"] == "n1"
    reasons = {r["seq"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {5: "missing_key", 6: "missing_key", 7: "bad_key", 8: "bad_key",
                       9: "not_json", 10: "not_json"}
    d1 = tables["dict1"].collect()
    assert [(r["dict_id"], r["dict_value"]) for r in d1] == [(5, " Spaced  ")]
    assert dict(tables["dict1"].dtypes)["modified"] == "timestamp_ntz"
    assert [(r["dict_id"], r["dict_value"]) for r in tables["dict2"].collect()] == [(4, "Ünïcode")]


def test_field_report_and_null_counts(spark):
    raw = spark.createDataFrame([(s, r, AT, p) for s, r, p in MESSAGES], RAW_FEED)
    report = {(r["resource"], r["field"]): (r["first_seq"], r["messages"], r["non_null"], r["is_new"])
              for r in feed.field_report(raw).collect()}
    assert report[("facts", "source_note")] == (4, 1, 1, True)
    assert report[("facts", "modified")] == (1, 2, 0, False)
    assert report[("facts", "id")][1] == 7          # objects with an id field, resend included
    counts = {r["column_name"]: r["null_count"] for r in feed.null_violation_counts(raw).collect()}
    assert counts["id"] == 4 and counts["created"] == 5


def test_odd_and_clashing_field_names_get_columns(spark):
    payloads = ['{"dict_id": 1, "dict_value": "plain"}',
                '{"dict_id": 2, "DICT_ID": 9, "it\'s": "odd", "a.b": true, "Note": "N", "note": null, "": 1}',
                '{"dict_id": 3, "note": "n", "say \\"hi\\"": {"x": 1}}']
    raw = spark.createDataFrame([(i, "dict2", AT, p) for i, p in enumerate(payloads)], RAW_FEED)
    ds = feed.feed_dataset(spark)
    report = feed.feed_schema_evolution(raw, ds, 1, AT).where("is_new").collect()
    assert {r.field for r in report} == {"DICT_ID", "it's", "a.b", "Note", "note", "", 'say "hi"'}
    rows = {r["dict_id"]: {k: v for k, v in r.asDict().items() if v is not None and k not in ("seq", "dict_id")}
            for r in ds.table("feed_dict2").collect()}
    assert rows == {1: {"dict_value": "plain"},
                    2: {"DICT_ID_2": "9", "it's": "odd", "a_b": "true", "Note": "N", "_": "1"},
                    3: {"note_2": "n", 'say "hi"': '{"x":1}'}}
