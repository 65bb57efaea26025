"""Language identification with Bloom filters that share their bits among languages.

One table holds, for each hash slot, a mask with one bit per language: the
filters of all languages, bit-sliced.  Looking an n-gram up in ``HASHES`` slots and
joining the masks with AND returns every language that contains it.  A text's
score for a language is the share of its n-grams that the language contains,
less what false positives of its filter explain.

An n-gram belongs to a language if it makes up enough of the language's text, so
that stray foreign words in a large corpus do not fill the filters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.spans import FOLD, blocks, byte_table, mix, runs
from ledgerline.llm.tables import saved

NGRAM = 4  # bytes
SLOT_BITS, HASHES = 18, 3
COUNT_BITS = 18
MIN_SHARE = 2e-5
CHUNK = 1 << 14
LETTER = byte_table(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))


def ngrams(texts: pa.Array):
    """Yield ``(first row, n-grams, offsets)``: runs of bytes in words with their borders."""
    for row, data, offsets in blocks(texts):
        n = len(offsets) - 1
        if len(data) < NGRAM:
            yield row, np.zeros(0, np.uint64), np.zeros(n + 1, np.int64)
            continue
        letter = LETTER[data]
        plain = np.where(letter, FOLD[data], 32).astype(np.uint64)
        grams = plain[:-3] << 24 | plain[1:-2] << 16 | plain[2:-1] << 8 | plain[3:]
        # One text only, and not just a border between words.
        doc = np.searchsorted(offsets, np.arange(len(grams)), "right") - 1
        good = (offsets[doc + 1] >= np.arange(len(grams)) + NGRAM) & letter[1:-2] & letter[2:-1]
        yield row, grams[good], np.searchsorted(np.flatnonzero(good), offsets)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages and the table of masks (slots x 64-bit words of language bits).

    Every row with a text and a language counts.  The driver gets one table of
    counts per language, of fixed size.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("t"))

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for row, grams, offsets in ngrams(batch.column(1)):
                slots = (mix(grams) >> np.uint64(64 - COUNT_BITS)).astype(np.int64)
                own = np.repeat(names[row:row + len(offsets) - 1], np.diff(offsets))
                for name in set(names[row:row + len(offsets) - 1]):
                    counts[name] = counts.get(name, 0) + np.bincount(
                        slots[own == name], minlength=1 << COUNT_BITS)
        for name, found in counts.items():
            for c in range(0, len(found), CHUNK):
                yield pa.RecordBatch.from_arrays([
                    pa.array([name]), pa.array([c], pa.int64()),
                    pa.array([found[c:c + CHUNK].astype(np.int64).tobytes()], pa.binary())],
                    ["lang", "chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CHUNK, np.int64)
        for batch in batches:
            for cell in batch.column("counts"):
                total += np.frombuffer(cell.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([*[batch.column(c).slice(0, 1) for c in ("lang", "chunk")],
                                          pa.array([total.tobytes()], pa.binary())],
                                         ["lang", "chunk", "counts"])

    schema = "lang string, chunk long, counts binary"
    tables: dict[str, np.ndarray] = {}
    for r in known.mapInArrow(count, schema).groupBy("lang", "chunk").applyInArrow(
            add, schema).collect():
        tables.setdefault(r["lang"], np.zeros(1 << COUNT_BITS))[
            r["chunk"]:r["chunk"] + CHUNK] = np.frombuffer(r["counts"], np.int64)
    langs = sorted(tables)
    members = [tables[x] / max(1, tables[x].sum()) >= MIN_SHARE for x in langs]
    return langs, np.array(members).reshape(len(langs), 1 << COUNT_BITS)


def filters(members: np.ndarray) -> np.ndarray:
    """Bit-sliced Bloom filters: per slot, a bit for each language with an n-gram there."""
    masks = np.zeros((1 << SLOT_BITS, max(1, -(-len(members) // 64))), np.uint64)
    for i, found in enumerate(members):
        for slots in hashed(np.flatnonzero(found).astype(np.uint64)):
            masks[slots, i // 64] |= np.uint64(1 << (i % 64))
    return masks


def hashed(buckets: np.ndarray) -> list[np.ndarray]:
    """The ``HASHES`` slots of each n-gram bucket."""
    return [(mix(buckets + np.uint64((k + 1) << 40)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            for k in range(HASHES)]


def identified(docs: DataFrame, model: tuple[list[str], np.ndarray], key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` of every row.

    ``und`` with score 0 stands for a text that is NULL or has no letter.  A text
    too short for an n-gram gets the first language with score 0.
    """
    langs, members = model
    shared = docs.sparkSession.sparkContext.broadcast((langs, filters(members)))

    def identify(batches):
        names, masks = shared.value
        rates = np.array([((masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean()
                          for i in range(len(names))]) ** HASHES  # of false positives
        for batch in batches:
            for row, grams, offsets in ngrams(batch.column(1)):
                found = None
                for slots in hashed(mix(grams) >> np.uint64(64 - COUNT_BITS)):
                    found = masks[slots] if found is None else found & masks[slots]
                n = np.diff(offsets)
                shares = np.zeros((len(n), len(names)))
                for i in range(len(names)):
                    sums = np.append(0, np.cumsum((found[:, i // 64] >> np.uint64(i % 64))
                                                  & np.uint64(1)).astype(np.int64))
                    share = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(n, 1)
                    shares[:, i] = np.clip((share - rates[i]) / max(1e-9, 1 - rates[i]), 0, 1)
                best = shares.argmax(1) if names else np.zeros(len(n), int)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(n)),
                    pa.array([names[i] for i in best] if names else ["und"] * len(n), pa.string()),
                    pa.array(shares[np.arange(len(n)), best] if names else np.zeros(len(n)))],
                    [key, "lang_pred", "score"])

    schema = T.StructType([docs.schema[key], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    text_ = F.col(text).cast("string")
    has_letter = F.coalesce(text_.rlike(r"\p{L}"), F.lit(False))
    none = docs.where(~has_letter).select(key, F.lit("und").alias("lang_pred"),
                                          F.lit(0.0).alias("score"))
    return docs.where(has_letter).select(key, text_).mapInArrow(identify, schema).union(none)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the keys."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return identified(docs, learn(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
