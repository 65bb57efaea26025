"""Hard negatives for contrastive training: close vectors of another label.

For each anchor, the nearest vectors of its own label are its positives.  For
each of these, the hard negatives are the nearest vectors of other labels whose
similarity lies in a window just below the positive's, so that they are hard but
unlikely to be unlabelled positives.

Similarity is the inner product of scaled whole numbers, so results are exact
and the same on every machine.  Anchors and candidates meet in a grid of cells
of bounded size.  A cell multiplies its two matrices tile by tile and keeps a
small heap of the best candidates for each anchor and window; the heaps of all
cells are then merged.  The first pass finds the positives, whose scores set the
windows of the second.

Defined results: rows without id, label or vector, with a component that is NULL
or not finite, or with one so large that products could leave 64 bits, take no
part.  Equal rows count once.  Rows with the anchor's own id are never its
partners.  Ties go to the smaller id.  A shorter vector counts as filled up with
zeros.  An empty table, or one without anchors, gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.strassen import multiply
from ledgerline.llm.tables import saved

#: Rows that a cell of the grid holds at most, on average.
CELL_ANCHORS = 16_384
CELL_CANDIDATES = 65_536
#: Anchors and candidates whose scores are in memory at once.
TILE_ANCHORS = 512
TILE_CANDIDATES = 4096
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1

BEST = "anchor_id long, anchor_key long, window int, id long, score long"


def scaled_vectors(df: DataFrame, id_column: str, vector: str, label: str, scale: int) -> DataFrame:
    """``(id, label, vector, key)`` of the rows that take part, with whole components."""
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    fits = F.least(F.sqrt(F.lit(2.0 ** 63) / F.size(vector)), F.lit(2.0 ** 31 - 1))
    usable = F.forall(F.col(vector), lambda x: F.coalesce(
        F.abs(x.cast("double") * F.lit(float(scale))) < fits - 1, F.lit(False)))
    rows = df.where(F.col(id_column).isNotNull() & F.col(label).isNotNull()
                    & F.col(vector).isNotNull()).where(usable)
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label).alias("label"),
                       whole.cast("array<int>").alias("vector"))
    # Tells apart anchors that share an id.
    return rows.distinct().withColumn("key", F.xxhash64("label", "vector"))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = vectors.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.combine_chunks().flatten().to_numpy()
    return out


class Heaps:
    """The ``k`` best ``(score, id)`` of each owner, best first; mergeable in any order."""

    def __init__(self, owners: int, k: int):
        self.k = k
        self.entries = tuple(np.zeros(0, np.int64) for _ in range(3))  # owner, score, id
        self.least = np.full(owners, LOWEST)  # what a new entry has to reach

    def push(self, owner: np.ndarray, score: np.ndarray, ident: np.ndarray) -> None:
        owner, score, ident = map(np.concatenate, zip(self.entries, (owner, score, ident)))
        order = np.lexsort((ident, -score, owner))
        owner, score, ident = owner[order], score[order], ident[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        self.least[owner[rank == self.k - 1]] = score[rank == self.k - 1]
        keep = rank < self.k
        self.entries = owner[keep], score[keep], ident[keep]


def _push_tile(heaps: Heaps, first: int, scores: np.ndarray, low: np.ndarray, high: np.ndarray,
               partner: np.ndarray, ids: np.ndarray) -> None:
    """Offer a tile's partners with scores from ``low`` to ``high`` to the heaps of its rows."""
    low = np.maximum(low, heaps.least[first:first + len(scores)])
    hit = partner & (scores >= low[:, None]) & (scores <= high[:, None])
    many = np.flatnonzero(hit.sum(axis=1) > 4 * heaps.k)
    if len(many):  # only the tile's best can get in
        inside = np.where(hit[many], scores[many], LOWEST)
        best = np.partition(inside, -heaps.k, axis=1)[:, -heaps.k]
        hit[many] &= scores[many] >= best[:, None]
    row, column = np.nonzero(hit)
    if len(row):
        heaps.push(first + row, scores[row, column], ids[column])


def _cell(same_label: bool, k: int) -> Callable[[pa.Table], pa.Table]:
    """Searches one cell: its anchors with their windows against its candidates."""

    def search(cell: pa.Table) -> pa.Table:
        is_anchor = cell["windows"].is_valid()
        anchors, rest = cell.filter(is_anchor), cell.filter(pa.compute.invert(is_anchor))
        schema = pa.schema([("anchor_id", pa.int64()), ("anchor_key", pa.int64()),
                            ("window", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])
        if not (len(anchors) and len(rest)):
            return schema.empty_table()
        width = pa.compute.max(pa.compute.list_value_length(cell["vector"])).as_py()
        left, right = _matrix(anchors["vector"], width), _matrix(rest["vector"], width).T
        ids, own = rest["id"].to_numpy(), anchors["id"].to_numpy()
        labels, own_labels = (pa.compute.dictionary_encode(cell["label"]).combine_chunks().indices
                              .to_numpy()[np.flatnonzero(is_anchor.to_numpy() == side)]
                              for side in (False, True))
        windows = anchors["windows"].to_pylist()
        most = max(map(len, windows))
        # A window that an anchor doesn't have is empty: its low end lies above its high end.
        bounds = np.array([[(w["low"], w["high"]) for w in ws] + [(HIGHEST, LOWEST)] * (most - len(ws))
                           for ws in windows], np.int64).reshape(len(windows), most, 2)
        heaps = [Heaps(len(anchors), k) for _ in range(most)]
        for a in range(0, len(anchors), TILE_ANCHORS):
            rows = slice(a, a + TILE_ANCHORS)
            for c in range(0, len(rest), TILE_CANDIDATES):
                columns = slice(c, c + TILE_CANDIDATES)
                scores = multiply(left[rows], right[:, columns])
                partner = ((own_labels[rows, None] == labels[columns]) == same_label) & (
                    own[rows, None] != ids[columns])
                for w, heap in enumerate(heaps):
                    _push_tile(heap, a, scores, *bounds[rows, w].T, partner, ids[columns])
        keys = anchors["key"].to_numpy()
        return pa.concat_tables(pa.table(
            [own[owner], keys[owner], np.full(len(owner), w, np.int32), ident, score], schema=schema)
            for w, (owner, score, ident) in enumerate(heap.entries for heap in heaps))

    return search


def best_partners(anchors: DataFrame, candidates: DataFrame, cells: tuple[int, int],
                  same_label: bool, k: int) -> DataFrame:
    """The ``k`` best candidates, with their ``rank``, in each of each anchor's ``windows``.

    ``cells`` says into how many parts the anchors and the candidates are dealt;
    each part of the one meets each part of the other in one cell.
    """
    down, across = cells

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("id", "key"), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    grid = (anchors.select("*", part(down).alias("_down"), every(across).alias("_across"))
            .unionByName(candidates.select("*", part(across).alias("_across"), every(down).alias("_down")),
                         allowMissingColumns=True))
    found = grid.groupBy("_down", "_across").applyInArrow(_cell(same_label, k), BEST)
    order = Window.partitionBy("anchor_id", "anchor_key", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(df: DataFrame, is_anchor: Column, id_column: str = "vec_id",
                   vector: str = "embedding", label: str = "label", positives: int = 5,
                   negatives: int = 5, window: tuple[int, int] = (80, 100),
                   scale: int = 256) -> DataFrame:
    """The hard negatives of each anchor and positive, best first.

    ``is_anchor`` picks the anchors by the column ``id``.  A negative's score must
    be between ``window[0]`` and ``window[1]`` percent of the positive's.
    """
    vectors = saved(scaled_vectors(df, id_column, vector, label, scale), "vectors")
    anchors = vectors.where(is_anchor)
    counts = vectors.agg(F.count_if(is_anchor), F.count("*")).first()
    down = -(-counts[0] // CELL_ANCHORS) or 1
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = down, max(-(-counts[1] // CELL_CANDIDATES), tasks // down, 1)

    whole = F.array(F.struct(F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high")))
    near = saved(best_partners(anchors.withColumn("windows", whole), vectors, cells, True, positives)
                 .select("anchor_id", "anchor_key", F.col("rank").alias("place"),
                         F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
                 "positives")

    # Whole-number ends of the window: the least and greatest score within the percentages.
    def percent(part: int, up: bool) -> Column:
        exact = F.col("positive_score").cast("decimal(38,0)") * part / 100
        return (F.ceil(exact) if up else F.floor(exact)).cast("long")

    ends = near.select("anchor_id", "anchor_key", F.struct(
        "place", percent(window[0], True).alias("low"), percent(window[1], False).alias("high")).alias("w"))
    windows = ends.groupBy("anchor_id", "anchor_key").agg(F.transform(
        F.array_sort(F.collect_list("w")), lambda w: F.struct(w["low"], w["high"])).alias("windows"))
    searching = (anchors.join(windows, (anchors["id"] == windows["anchor_id"])
                              & (anchors["key"] == windows["anchor_key"]))
                 .drop("anchor_id", "anchor_key"))
    hard = best_partners(searching, vectors, cells, False, negatives).withColumn(
        "place", F.col("window") + 1)
    return near.join(hard, ["anchor_id", "anchor_key", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
