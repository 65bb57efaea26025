"""What packing stores between its steps."""

from __future__ import annotations

from pathlib import Path

import numpy as np

import corpus_pipeline
from ledgerline.llm import packing
from tests.llm import odd_rows


def test_stored_ids_take_little_more_than_their_used_bytes(spark, monkeypatch):
    ids = np.random.default_rng(0).integers(0, 50_000, (200, 1024)).astype("<u4")
    pieces = spark.createDataFrame([(i, 1024, bytearray(x.tobytes())) for i, x in enumerate(ids)],
                                   "doc_id long, length long, ids binary").coalesce(1)
    tables = {}

    def saved(df, name, *args):
        tables[name] = packing_saved(df, name, *args)
        return tables[name]

    packing_saved = packing.saved
    monkeypatch.setattr(packing, "saved", saved)
    assert packing.pack(pieces).count() == 200
    size = sum(Path(f.removeprefix("file:")).stat().st_size
               for f in tables["ranked-pieces"].inputFiles())
    assert size < 0.7 * ids.nbytes


def test_texts_are_encoded_and_ranked_in_one_python_pass(spark, monkeypatch):
    """Two passes keep twice as many workers, and each of them comes to hold a tokenizer."""
    plans = {}

    def saved(df, name, *args):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return packing_saved(df, name, *args)

    packing_saved = packing.saved
    monkeypatch.setattr(packing, "saved", saved)
    docs = odd_rows.documents(spark)
    packed = corpus_pipeline.pack(spark, docs, "")
    assert plans["ranked-pieces"].count("MapInArrow") == 1
    whole = packing.pack(packing.token_pieces(docs))
    assert packed.columns == whole.columns
    assert sorted(map(str, packed.collect())) == sorted(map(str, whole.collect()))
