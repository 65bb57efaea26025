"""Packing: documents into sequences of fixed size, as a cutting-stock problem.

A document's ids are cut into full sequences and one rest.  How many rests there
are of each length class is all that the packing plan needs to know: ``CLASSES``
numbers, whatever the corpus size.  Column generation solves the linear program
over patterns (sets of classes that fit one sequence), with a knapsack by dynamic
programming to price new patterns.  Rounded down, the patterns say which ranks
of which class go together; what rounding leaves over is packed best fit.  Spark
ranks the rests and looks up their places.

Lengths round up to a class, which costs half a class (4 of 1024 ids) of padding
per piece and keeps the linear program small enough to solve in seconds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.tables import saved, small_side
from ledgerline.llm.tokens import encoder, vocabulary_path, with_end

SIZE = 1024
CLASSES = 128
# A piece's length class, the task that ranked it, and its rank among that task's pieces of the class.
RANKS = ["_pack_class", "_pack_task", "_pack_rank"]

Pattern = tuple[tuple[int, int], ...]  # (length, how many of it)


def fill(worth: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths that fits ``size``; ``worth[i]`` is of length i."""
    best = np.zeros(size + 1)
    took = np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        values = best[room - 1::-1][:room] + worth[1:room + 1]
        i = int(values.argmax())
        if values[i] > best[room - 1] + 1e-12:
            best[room], took[room] = values[i], i + 1
        else:
            best[room] = best[room - 1]
    counts, room = np.zeros(size + 1, np.int64), size
    while room:
        counts[took[room]] += took[room] > 0
        room -= max(1, took[room])
    return float(best[size]), counts


def invert(matrix: np.ndarray) -> np.ndarray:
    """The inverse by Gauss-Jordan elimination.

    It keeps to numpy's own loops: a threaded linear algebra library can hang in
    a process that has started Spark's JVM.
    """
    n = len(matrix)
    rows = np.hstack([matrix, np.eye(n)])
    for i in range(n):
        pivot = i + int(np.abs(rows[i:, i]).argmax())
        rows[[i, pivot]] = rows[[pivot, i]]
        rows[i] /= rows[i, i]
        factors = rows[:, i].copy()
        factors[i] = 0
        rows -= factors[:, None] * rows[i]
    return rows[:, n:]


def solve_patterns(demand: np.ndarray, size: int, gap: float = 0.002,
                   max_columns: int = 5000) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each, so that they hold ``demand[i]`` lengths of i.

    Stops once the use of sequences is within ``gap`` of the bound that the
    knapsack proves, or after ``max_columns`` new patterns; the result always
    meets the demand exactly, only with more padding.
    """
    lengths = np.flatnonzero(demand)
    if not len(lengths):
        return []
    columns = np.diag(size // lengths).astype(float)
    inverse, need = np.diag(1 / np.diag(columns)), demand[lengths].astype(float)
    least = float((lengths * need).sum()) / size
    for step in range(1, max_columns + 1):
        if step % 250 == 0:
            inverse = invert(columns)
        prices, amounts = inverse.sum(0), (inverse * need).sum(1)
        worth = np.zeros(size + 1)
        worth[lengths] = prices
        value, counts = fill(worth, size)
        used = amounts.sum()
        if value <= 1 + 1e-9 or used <= (1 + gap) * max(least, used / value):
            break
        new = counts[lengths].astype(float)
        shift = (inverse * new).sum(1)
        up = shift > 1e-9
        ratio = np.full(len(lengths), np.inf)
        ratio[up] = np.maximum(amounts[up], 0) / shift[up]
        out = int(ratio.argmin())
        columns[:, out] = new
        inverse[out] /= shift[out]
        others = np.arange(len(lengths)) != out
        inverse[others] -= np.outer(shift[others], inverse[out])
    amounts = np.maximum((invert(columns) * need).sum(1), 0)
    found = []
    for column, amount in zip(columns.T, amounts):
        counts = np.zeros(size + 1, np.int64)
        counts[lengths] = np.rint(column)
        found.append((counts, float(amount)))
    return found


def best_fit(demand: np.ndarray, size: int) -> list[np.ndarray]:
    """Pack lengths one by one, longest first, each where it leaves the least room."""
    open_at: list[list[np.ndarray]] = [[] for _ in range(size + 1)]
    rooms = np.zeros(size + 1, np.int64)
    for length in np.flatnonzero(demand)[::-1]:
        for _ in range(demand[length]):
            fits = np.flatnonzero(rooms[length:])
            room = int(length + fits[0]) if len(fits) else size
            bin_ = open_at[room].pop() if len(fits) else np.zeros(size + 1, np.int64)
            rooms[room] -= len(fits) > 0
            bin_[length] += 1
            open_at[room - length].append(bin_)
            rooms[room - length] += 1
    return [b for bins in open_at for b in bins]


def plan_sequences(demand: np.ndarray, size: int = CLASSES) -> list[tuple[Pattern, int]]:
    """``(pattern, times)`` that hold exactly ``demand[i]`` pieces of each length i."""
    demand = demand.astype(np.int64)
    plan: dict[Pattern, int] = {}
    left = demand.copy()

    def use(counts: np.ndarray, times: int) -> None:
        key = tuple((int(i), int(counts[i])) for i in np.flatnonzero(counts)[::-1])
        plan[key] = plan.get(key, 0) + times

    for counts, amount in solve_patterns(demand, size):
        times = int(min(np.floor(amount + 1e-6), *(left[i] // counts[i]
                                                   for i in np.flatnonzero(counts))))
        if times > 0:
            use(counts, times)
            left -= times * counts
    for counts in best_fit(left, size):
        use(counts, 1)
    return list(plan.items())


def class_width(size: int) -> int:
    """How many lengths make a class."""
    return -(-size // CLASSES)


def with_ranks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Add the columns ``RANKS``, counting the pieces of each class as they pass by."""
    unit = class_width(size)
    task, seen = TaskContext.get().partitionId(), np.zeros(-(-size // unit) + 1, np.int64)
    for batch in batches:
        kind = -(-np.asarray(batch.column("length")) // unit)
        order = np.argsort(kind, kind="stable")
        counts = np.bincount(kind, minlength=len(seen))
        rank = np.empty(len(kind), np.int64)
        rank[order] = np.arange(len(kind)) - np.repeat(np.cumsum(counts) - counts, counts)
        rank += seen[kind]
        seen += counts
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(kind), pa.array(np.full(len(rank), task)), pa.array(rank)],
            [*batch.schema.names, *RANKS])


def token_pieces(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id",
                 text: str = "text", size: int = SIZE, end_id: int = 0,
                 ranked: bool = False) -> DataFrame:
    """Every document's ids, closed by ``end_id``, cut into pieces of at most ``size``.

    Returns ``key``, ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).  A NULL or empty
    text is one piece with only the end id.  Repeated rows are packed as often as they occur.

    With ``ranked``, the pieces also get the columns ``RANKS``, and ``pack`` needs no Python
    workers of its own beside those that hold a tokenizer.  It must then get every piece once,
    with these columns and the same ``size``.
    """
    path = vocabulary_path(tokenizer)

    def cut(batches):
        for batch in batches:
            for row, ids, offsets in encoder(path).encode(batch.column(1)):
                ids, offsets = with_end(ids, offsets, end_id)
                tokens = np.diff(offsets)
                pieces = -(-tokens // size)
                doc = np.repeat(np.arange(len(tokens)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
                length = np.minimum(tokens[doc] - start, size)
                at = np.append(offsets[doc] + start, offsets[-1]).astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row + doc)), pa.array(start), pa.array(length),
                    pa.array(tokens[doc]),
                    pa.Array.from_buffers(pa.binary(), len(doc), [
                        None, pa.py_buffer(at), pa.py_buffer(ids)])],
                    [key, "start", "length", "doc_tokens", "ids"])

    schema = T.StructType([T.StructField(key, docs.schema[key].dataType)] + [
        T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens")] + [
        T.StructField("ids", T.BinaryType())] + [
        T.StructField(c, T.LongType()) for c in RANKS if ranked])
    return docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string")).mapInArrow(
        (lambda batches: with_ranks(cut(batches), size)) if ranked else cut, schema)


def pack(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` needs a column ``length`` from 1 to ``size``; other columns pass
    through, but for names that begin with ``_pack_``.  Pieces without the columns
    ``RANKS`` are ranked here.  Sequences are filled without gaps from 0.  An empty
    table gives an empty result.
    """
    columns = [c for c in pieces.columns if c not in RANKS]
    classes = -(-size // class_width(size))
    if len(columns) == len(pieces.columns):
        pieces = pieces.mapInArrow(lambda batches: with_ranks(batches, size), T.StructType(
            [*pieces.schema.fields, *[T.StructField(c, T.LongType()) for c in RANKS]]))
    # Token ids fill half of their bytes at most, which zstd makes use of and snappy does not.
    rows = saved(pieces, "ranked-pieces", "zstd")
    counts = saved(rows.groupBy("_pack_task", "_pack_class").agg(
        F.count("*").alias("_pack_n")), "piece-counts")
    before = saved(counts.select("_pack_task", "_pack_class", (F.sum("_pack_n").over(
        Window.partitionBy("_pack_class").orderBy("_pack_task")) - F.col("_pack_n"))
        .alias("_pack_before")), "rank-offsets")

    demand = np.zeros(classes + 1, np.int64)  # one number for each class: all that is collected
    for r in counts.groupBy("_pack_class").agg(F.sum("_pack_n").alias("n")).collect():
        demand[r["_pack_class"]] = r["n"]
    places, used, first = [], np.zeros(classes + 1, np.int64), 0
    for pattern, times in plan_sequences(demand, classes):
        at = 0
        for kind, copies in pattern:
            low = int(used[kind])
            used[kind] += copies * times
            places.append((kind, low, int(used[kind]), first, copies, at))
            at += copies
        first += times
    slots = rows.sparkSession.createDataFrame(places, ", ".join(
        f"_pack_{c} long" for c in ("class", "from", "to", "first", "copies", "at")))
    rank = F.col("_pack_rank") + F.col("_pack_before")
    placed = rows.join(small_side(before), ["_pack_task", "_pack_class"]).withColumn(
        "_pack_rank", rank).drop("_pack_before").join(F.broadcast(slots), "_pack_class").where(
        (F.col("_pack_rank") >= F.col("_pack_from")) & (F.col("_pack_rank") < F.col("_pack_to")))
    since = F.col("_pack_rank") - F.col("_pack_from")
    placed = placed.select(
        *[F.col(f"`{c}`") for c in columns],
        (F.col("_pack_first") + F.floor(since / F.col("_pack_copies"))).alias("sequence_id"),
        (F.col("_pack_at") + since % F.col("_pack_copies")).alias("_pack_place"))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("_pack_place").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).drop("_pack_place")


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 ids, with its checksum."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = token_pieces(docs, ranked=True).select("doc_id", "start", "length", F.crc32(
        "ids").alias("ids_crc32"), "doc_tokens", *RANKS)
    return pack(pieces)
