"""Near-duplicate documents by SuperMinHash, banding, exact checks and union-find.

A document is its set of distinct five-word shingles.  Documents with equal sets
form a class, and only one document of a class goes on.  SuperMinHash gives each
class a signature: at level j every shingle proposes ``j + r`` to the slot that
its own permutation ranks j-th, and a slot keeps the least value.  A document is
done as soon as no later level can lower a slot, which long texts reach after two
or three of 128 levels.  Classes that agree on a band of four slots are candidates;
links are confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.spans import FOLD, SPACE, blocks, chained, mix, runs, span_hashes
from ledgerline.llm.tables import saved, small_side

SLOTS, BAND = 128, 4  # a pair at 0.75 shares none of the 32 bands in 5 of a million cases
SHINGLE = 5
PIVOT_ROUNDS = 3
PARITY = 16  # words of 64 parity bits


def shingle_sets(texts: pa.Array):
    """Yield ``(first row, shingles, offsets)``: the sorted distinct shingles of each text.

    A shingle is a 48-bit hash of five words.  A text of fewer words has one
    shingle, a text without words none.
    """
    for row, data, offsets in blocks(texts):
        data = FOLD[data]
        starts, ends = runs(~SPACE[data], offsets) if len(data) else (np.zeros(0, int),) * 2
        hashes = span_hashes(data, starts, ends) if len(starts) else np.zeros(0, np.uint64)
        first = np.searchsorted(starts, offsets)
        counts = np.diff(first)
        windows = np.maximum(counts - SHINGLE + 1, 0)
        docs = np.repeat(np.arange(len(counts)), windows)
        at = np.arange(len(docs)) - np.repeat(np.cumsum(windows) - windows, windows)
        found = chained(hashes, SHINGLE)[first[:-1][docs] + at]
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
        whole = [chained(hashes[first[i]:first[i + 1]], int(counts[i]))[0] for i in short]
        docs = np.concatenate([docs, short]).astype(np.uint64)
        found = np.concatenate([found, np.array(whole, np.uint64)])
        keys = np.sort((docs << np.uint64(48)) | (found >> np.uint64(16)))
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
        yield (row, keys & np.uint64((1 << 48) - 1), np.searchsorted(
            keys >> np.uint64(48), np.arange(len(counts) + 1).astype(np.uint64)))


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The SuperMinHash signature of each set: a row of ``SLOTS`` numbers."""
    n, mask = len(offsets) - 1, np.uint32(SLOTS - 1)
    slots = np.full(n * SLOTS, 0xFFFFFFFF, np.uint32)
    doc = np.repeat(np.arange(n), np.diff(offsets))
    seeds = mix(shingles)
    # Each shingle permutes the ranks 0..127 by two keyed rounds, both invertible.
    keys = [((seeds >> np.uint64(s)) & np.uint64(SLOTS - 1)).astype(np.uint32)
            for s in (0, 7, 14, 21)]
    for level in range(SLOTS):
        rank = ((np.uint32(level) + keys[0]) * (keys[1] | np.uint32(1))) & mask
        rank ^= rank >> np.uint32(4)
        rank = (rank * (keys[2] | np.uint32(1)) + keys[3]) & mask
        rank ^= rank >> np.uint32(3)
        r = (mix(seeds + np.uint64(level + 1)) >> np.uint64(40)).astype(np.uint32)
        np.minimum.at(slots, doc * SLOTS + rank, np.uint32(level << 24) | r)
        open_ = slots.reshape(n, SLOTS).max(1) >= (level + 1) << 24
        go_on = open_[doc]
        if not go_on.any():
            break
        if not go_on.all():
            doc, seeds, keys = doc[go_on], seeds[go_on], [k[go_on] for k in keys]
    return slots.reshape(n, SLOTS)


def set_digests(shingles: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Two digests of each set, which don't depend on the order of its shingles."""
    digests = []
    for salt in (1, 2):
        sums = np.zeros(len(shingles) + 1, np.uint64)
        np.cumsum(mix(shingles + np.uint64(salt << 50)), out=sums[1:])
        digests.append((sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64))
    return digests


def parity_bits(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``PARITY`` words for each set: its shingles by hash, counted modulo 2.

    Two sets differ in at most as many bits as they have shingles apart.
    """
    n = len(offsets) - 1
    out = np.zeros(n * PARITY, np.uint64)
    word = np.repeat(np.arange(n), np.diff(offsets)) * PARITY + (
        (shingles >> np.uint64(6)) & np.uint64(PARITY - 1)).astype(np.int64)
    np.bitwise_xor.at(out, word, np.uint64(1) << (shingles & np.uint64(63)))
    return out.view(np.int64)


def sketches(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row ``key``, ``n_shingles``, two digests of the set, and a hash for each band."""

    def sketch(batches):
        for batch in batches:
            for row, shingles, offsets in shingle_sets(batch.column(1)):
                n = np.diff(offsets)
                slots = signatures(shingles, offsets).astype(np.uint64)
                bands = np.arange(SLOTS // BAND, dtype=np.uint64)[None, :].repeat(len(n), 0)
                for k in range(BAND):
                    bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + slots[:, k::BAND])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(n)), pa.array(n.astype(np.int64)),
                    *map(pa.array, set_digests(shingles, offsets)), pa.ListArray.from_arrays(
                        pa.array(np.arange(len(n) + 1, dtype=np.int32) * bands.shape[1]),
                        pa.array(np.ascontiguousarray(bands).view(np.int64).ravel()))],
                    [key, "n_shingles", "digest_a", "digest_b", "bands"])

    schema = T.StructType([T.StructField(key, docs.schema[key].dataType)] + [
        T.StructField(c, T.LongType()) for c in ("n_shingles", "digest_a", "digest_b")] + [
        T.StructField("bands", T.ArrayType(T.LongType()))])
    return docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string")).mapInArrow(
        sketch, schema)


def full_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per row ``key``, its whole set ``shingles``, its ``parity`` bits and its two digests."""

    def collect(batches):
        for batch in batches:
            for row, shingles, offsets in shingle_sets(batch.column(1)):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(offsets) - 1), pa.ListArray.from_arrays(
                        pa.array(offsets.astype(np.int32)), pa.array(shingles.view(np.int64))),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(offsets), dtype=np.int32) * PARITY),
                        pa.array(parity_bits(shingles, offsets))),
                    *map(pa.array, set_digests(shingles, offsets))],
                    [key, "shingles", "parity", "digest_a", "digest_b"])

    return docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string")).mapInArrow(
        collect, T.StructType([T.StructField(key, docs.schema[key].dataType),
                               T.StructField("shingles", T.ArrayType(T.LongType())),
                               T.StructField("parity", T.ArrayType(T.LongType())),
                               T.StructField("digest_a", T.LongType()),
                               T.StructField("digest_b", T.LongType())]))


def compared(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` with the Jaccard distance of their sets, and if that is a link."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - both
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", (1 - both / either).alias("distance"),
        (100 * both >= min_percent * either).alias("linked"))


def _united(batches):
    """Union-find over the edges of one partition: each node with the least of its group."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    def out():
        edges = [(x, r) for x in parent if (r := root(x)) != x]
        return pa.RecordBatch.from_arrays([pa.array([e[i] for e in edges], pa.int64())
                                           for i in (0, 1)], ["a", "b"])

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        if len(parent) > 2_000_000:  # hand on what is united so far, and start afresh
            yield out()
            parent.clear()
    yield out()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id connected to it) of every node but the least ones.

    Partitions unite their own edges; the rest is joined by moving edges to ever
    smaller neighbours until every node points at the least one of its group.
    """
    edges = saved(edges.mapInArrow(_united, "a long, b long"), "edges")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.col("m").alias("b"))
        large = saved(large.where("a != b").distinct(), "edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col(
                "m").alias("b")))).alias("e")).select("e.a", "e.b").where("a != b").distinct()
        edges = saved(small, "edges")
        # Done when no node has two edges and no target has an edge of its own.
        twice = edges.groupBy("a").count().where("count > 1").limit(1)
        onward = edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").limit(1)
        if not twice.select("a").union(onward.select("a")).count():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          min_percent: int = 75) -> DataFrame:
    """Per document ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the least key reachable over links of ``min_percent``
    percent similarity; that document is kept.  Texts without words have no links.
    Keys are integers.  Rows that repeat a key count as one document (with the
    larger set, if texts differ); rows without a key are left out.
    """
    rows = saved(sketches(docs.where(F.col(f"`{key}`").isNotNull()), key, text), "sketches").select(
        F.col(key).cast("long").alias("id"), "n_shingles", "digest_a", "digest_b", "bands")
    digest = ["n_shingles", "digest_a", "digest_b"]
    sets_of_key = rows.groupBy("id").agg(F.max(F.struct(*digest)).alias("s"), F.min(F.struct(*digest)).alias("other"))
    documents = sets_of_key.select("id", "s.*")
    # The other texts of a key that repeats take no part.
    several = small_side(saved(sets_of_key.where("s != other").select(F.col("id").alias("_id"), "s"), "several-texts"))
    rows = rows.join(several, (F.col("id") == F.col("_id")) & (F.struct(*digest) != F.col("s")), "left_anti")
    classes = saved(rows.where("n_shingles > 0").groupBy(*digest).agg(
        F.min("id").alias("rep"), F.first("bands").alias("bands")), "equal-sets")

    # Members of buckets that hold more than one class.
    exploded = classes.select("rep", F.col("n_shingles").alias("n"), F.explode("bands").alias("v"))
    shared = exploded.groupBy("v").agg(F.count("*").alias("members")).where("members > 1")
    members = saved(exploded.join(shared, "v"), "buckets")
    ids = members.select(F.col("rep").alias("id")).distinct()
    wanted = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("t"))
    sets = saved(full_sets(wanted.join(ids, "id", "left_semi"), "id", "t").groupBy("id").agg(
        F.max_by(F.struct("shingles", "parity"), F.struct(F.size("shingles"), "digest_a", "digest_b"))
        .alias("s")).select("id", "s.*"), "shingle-sets")

    links = tested = None
    groups = members.sparkSession.createDataFrame([], "id long, component long")
    for round_ in range(PIVOT_ROUNDS + 1):
        named = members.join(groups.withColumnRenamed("id", "rep"), "rep", "left").withColumn(
            "component", F.coalesce("component", "rep"))
        if round_:
            # Only buckets that still hold several groups, and pairs not yet tested, remain.
            mixed = named.groupBy("v").agg(F.min("component").alias("x"), F.max("component").alias(
                "y")).where("x != y").select("v")
            named = saved(named.where("members > 2").join(mixed, "v", "left_semi"), "mixed-buckets")
        if round_ < PIVOT_ROUNDS:
            # Compare all members with one pivot: as many pairs as members, however large a bucket.
            order = F.col("rep") if not round_ else F.xxhash64("rep", F.lit(round_))
            pivots = named.groupBy("v").agg(F.min_by(F.struct("rep", "n", "component"), order)
                                            .alias("p"))
            pairs = named.join(pivots, "v").select("rep", "n", "component", F.col("p.rep").alias(
                "rep_b"), F.col("p.n").alias("n_b"), F.col("p.component").alias("component_b"))
        else:
            # The rest: pairs between different groups of one bucket.  All members were
            # compared with the first pivot.  Jaccard distance is a metric, so two sets can't
            # be closer than their distances from the pivot differ.  Parity bits exclude nearly
            # all other pairs that are no links, however many members a bucket has.
            bits = [f"p{i}" for i in range(PARITY)]
            pair = (F.least("rep", "first") == F.col("a")) & (F.greatest("rep", "first") == F.col("b"))
            named = saved(named.join(first_pivots, "v").join(from_pivot, pair, "left").join(
                sets.select(F.col("id").alias("rep"), "parity"), "rep").select(
                "v", "rep", "n", "component", F.coalesce("distance", F.lit(0.0)).alias("d"),
                *[F.col("parity")[i].alias(c) for i, c in enumerate(bits)]), "pivot-distances")
            other = named.select("v", *[F.col(c).alias(f"{c}_b")
                                        for c in ("rep", "n", "component", "d", *bits)])
            apart = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_b"))) for c in bits)
            pairs = named.join(other, "v").where((F.col("component") < F.col("component_b")) & (
                F.abs(F.col("d") - F.col("d_b")) <= 1 - min_percent / 100 + 1e-9) & (
                (100 + min_percent) * apart <= (100 - min_percent) * (F.col("n") + F.col("n_b"))) & (
                100 * F.least("n", "n_b") >= min_percent * F.greatest("n", "n_b")))
        pairs = pairs.where((F.col("component") != F.col("component_b")) & (F.lit(not round_) | (
            100 * F.least("n", "n_b") >= min_percent * F.greatest("n", "n_b")))).select(
            F.least("rep", "rep_b").alias("a"), F.greatest("rep", "rep_b").alias("b")).distinct()
        pairs = saved(pairs.join(tested, ["a", "b"], "left_anti") if tested else pairs, "pairs")
        if not pairs.limit(1).count():
            if round_ and not named.limit(1).count():
                break
            continue
        tested = tested.union(pairs) if tested else pairs
        new = saved(compared(pairs, sets, min_percent), "compared")
        if not round_:
            first_pivots = members.groupBy("v").agg(F.min("rep").alias("first"))
            from_pivot = new.select("a", "b", "distance")
        new = new.where("linked").select("a", "b")
        links = links.union(new) if links else new
        if new.limit(1).count():
            groups = components(links)
    result = documents.join(classes.select(*digest, "rep"), digest, "left").join(
        groups.withColumnRenamed("id", "rep"), "rep", "left")
    component = F.coalesce("component", "rep", "id")
    return result.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"),
                         (F.col("id") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, columns unchanged.

    Rows without a key stay; rows that repeat a key stay or go together.
    """
    gone = near_duplicate_groups(docs, key, text).where("not kept").select(
        F.col(key).alias("_gone"))
    return docs.join(gone, docs[key] == gone["_gone"], "left_anti")


def document_groups(spark, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
