"""Remove lines that repeat earlier lines, by an exact set-similarity join.

A short line repeats another only if it has the same words in the same order; such
lines are found by digest alone.  A longer line is its set of words.  Words are
ordered by rarity, so two lines of Jaccard similarity t must share a word among the
first few of each (the prefix).  Only lines that share such a word are compared: by
their sizes, by the word's position and by parity bits of the sets, which differ in at
most as many places as the sets have words apart.  What passes is confirmed on the
full sets.

Spark deals the prefix words to buckets, in packed arrays rather than a row for each
word, and a task compares the lines of a bucket with numpy.  A line needs one similar
earlier line, so it looks for one that passes and stops there.  Lines for which that
one is not confirmed are compared with all others afterwards.

Rarity comes from a table of counts by hashed word, of fixed size for any corpus.
The join is exact with any order of words; better counts only make it faster.
Word sets are not stored: the texts are read again for the lines to confirm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.spans import FOLD, SPACE, blocks, mix, runs, span_hashes
from ledgerline.llm.tables import MAX_BROADCAST_ROWS, saved, small_side

COUNT_BITS = 24  # 16 MB of counts, sent to every task
CHUNK = 1 << 16
# Parity bits of a set in 64-bit numbers, by size class: up to 128 words, 256, 512, and more.
WIDTHS = np.array([2, 4, 8, 16])
CLASS_WORDS = np.array([128, 256, 512])
BUCKET = 1 << 18  # prefix words compared in one task at a time, at most about
MIN_BUCKETS = 256  # so that small tables are spread over all tasks as well
BLOCK = 1 << 17  # bytes of text split at a time; small enough for a processor's cache
HOT = 1 << 14  # lines that share a prefix word, from which on they are dealt to several buckets
HOT_SAMPLE = 64  # one line of so many is counted to find such words
MIN_WORDS = 8
MIN_PERCENT = 75


def line_words(texts: pa.Array):
    """Yield ``(first row, hashes, lines, docs, numbers)`` for runs of texts.

    ``hashes`` are those of the words, ``lines`` says which line of the run each is in;
    ``docs`` and ``numbers`` give each line's text in the run and place in the text.
    """
    for row, data, offsets in blocks(texts, BLOCK):
        if not len(data):
            continue
        data = FOLD[data]
        starts, ends = runs(~SPACE[data], offsets)
        if not len(starts):
            continue
        hashes = span_hashes(data, starts, ends)
        breaks = np.flatnonzero(data == 10)
        doc = np.searchsorted(offsets, starts, "right") - 1
        number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets[:-1])[doc]
        new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (number[1:] != number[:-1])])
        yield row, hashes, np.cumsum(new) - 1, doc[new], number[new]


def short_hashes(hashes: np.ndarray) -> np.ndarray:
    """The 32 bits by which words are compared within sets."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def sequence_digests(hashes: np.ndarray, lines: np.ndarray, n_lines: int) -> list[np.ndarray]:
    """Two digests per line of its words in their order; 0 for lines without any."""
    size = np.bincount(lines, minlength=n_lines)
    first = np.cumsum(size) - size
    place = (np.arange(len(lines)) - first[lines] + 1).astype(np.uint64)
    out = []
    for salt in (1, 2):
        total = np.append(np.uint64(0), np.cumsum(mix(hashes + mix(place + np.uint64(salt << 40)))))
        out.append((total[first + size] - total[first]).view(np.int64))
    return out


LOW_LEVELS = np.rint(8 * np.log2(1.0 + np.arange(1 << 12))).astype(np.uint8)


def to_levels(counts: np.ndarray) -> np.ndarray:
    """Counts on a scale of 255 levels, eight to a doubling; the first few counts are exact."""
    levels = LOW_LEVELS[np.minimum(counts, len(LOW_LEVELS) - 1).astype(np.int64)]
    high = counts >= len(LOW_LEVELS)
    levels[high] = np.minimum(np.rint(8 * np.log2(1.0 + counts[high])), 255)
    return levels


def from_levels(levels: np.ndarray) -> np.ndarray:
    return np.rint(2 ** (levels / 8) - 1).astype(np.int64)


def word_levels(texts: DataFrame) -> np.ndarray:
    """How often words occur by hash, in levels: ``2 ** COUNT_BITS`` bytes for any input."""

    def count(batches):
        counts = np.zeros(1 << COUNT_BITS, np.int32)
        for batch in batches:
            for _, hashes, *_ in line_words(batch.column(0)):
                slots = (short_hashes(hashes) >> np.uint32(32 - COUNT_BITS)).astype(np.int64)
                np.add.at(counts, slots, np.int32(1))  # several times faster than with other types
        parts = {i: to_levels(part).tobytes() for i, part in enumerate(counts.reshape(-1, CHUNK))
                 if part.any()}
        yield pa.RecordBatch.from_arrays([pa.array(parts.keys(), pa.int64()), pa.array(
            parts.values(), pa.binary())], ["chunk", "levels"])

    def add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CHUNK, np.int64)
        for batch in rows:
            for cell in batch.column("levels"):
                total += from_levels(np.frombuffer(cell.as_buffer(), np.uint8))
        yield pa.RecordBatch.from_arrays([batch.column("chunk").slice(0, 1), pa.array(
            [to_levels(total).tobytes()], pa.binary())], ["chunk", "levels"])

    table = np.zeros(1 << COUNT_BITS, np.uint8)
    schema = "chunk long, levels binary"
    for r in texts.mapInArrow(count, schema).groupBy("chunk").applyInArrow(
            add, schema).collect():  # at most 256 rows of 64 KB for any corpus
        table[r["chunk"] * CHUNK:(r["chunk"] + 1) * CHUNK] = np.frombuffer(r["levels"], np.uint8)
    return table


def lists(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """One list of ``sizes[i]`` values from ``first[i]`` on for each i."""
    ends = np.cumsum(sizes)
    at = np.repeat(first - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)),
                                    pa.array(values[at].view(np.int32)))


def parity_bits(words: np.ndarray, sizes: np.ndarray, widths: np.ndarray) -> pa.ListArray:
    """``widths[i]`` numbers for each set: bit b tells if an odd count of its words falls on b."""
    ends = np.cumsum(widths)
    kept = np.repeat(widths > 0, sizes)
    bit = np.repeat((ends - widths) * 64, sizes) + (words & np.repeat(64 * widths - 1, sizes))
    odd = np.bincount(bit[kept], minlength=int(ends[-1]) * 64) & 1
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(
        np.packbits(odd.astype(bool), bitorder="little").view(np.int64)))


def line_sets(docs: DataFrame, key: str, text: str, min_words: int, min_percent: int) -> DataFrame:
    """All lines that have words.

    Returns ``at`` (key and number of the line), ``n`` (different words), two digests
    and ``parity`` (the parity bits of the set), and ``prefix`` (its rarest words; 0 where
    no other line has the word).  For lines of fewer than ``min_words`` different words,
    the digests are those of the words in order, and prefix and parity are empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(word_levels(
        docs.select(F.col(f"`{text}`").cast("string"))))

    def split(batches):
        levels = shared.value
        once = to_levels(np.ones(1))[0]
        for batch in batches:
            for row, hashes, lines, docs_, numbers in line_words(batch.column(1)):
                words = short_hashes(hashes)
                rarity = levels[words >> np.uint32(32 - COUNT_BITS)].astype(np.uint64)
                order = np.sort((lines.astype(np.uint64) << np.uint64(40))
                                | (rarity << np.uint64(32)) | words)
                order = order[np.append(True, order[1:] != order[:-1])]
                first = np.searchsorted(order >> np.uint64(40),
                                        np.arange(len(docs_) + 1).astype(np.uint64))
                words = (order & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                alone = (order >> np.uint64(32)) & np.uint64(255) == once
                sums = []
                for salt in (1, 2):
                    total = np.append(np.uint64(0), np.cumsum(mix(
                        words.astype(np.uint64) + np.uint64(salt << 40))))
                    sums.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
                n, first = np.diff(first), first[:-1]
                short = n < min_words
                in_short = short[lines]
                for total, ordered in zip(sums, sequence_digests(
                        hashes[in_short], lines[in_short], len(n))):
                    total[short] = ordered[short]
                prefix = np.where(short, 0, n + (-min_percent * n) // 100 + 1)
                widths = np.where(short, 0, WIDTHS[np.searchsorted(CLASS_WORDS, n)])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row + docs_)), pa.array(numbers),
                    pa.array(n), *[pa.array(s) for s in sums],
                    parity_bits(words, n, widths),
                    lists(np.where(alone, np.uint32(0), words), first, prefix)],
                    [key, "line", "n", "digest_a", "digest_b", "parity", "prefix"])

    schema = T.StructType([T.StructField(key, docs.schema[key].dataType)] + [
        T.StructField(c, T.LongType()) for c in ("line", "n", "digest_a", "digest_b")] + [
        T.StructField("parity", T.ArrayType(T.LongType())),
        T.StructField("prefix", T.ArrayType(T.IntegerType()))])
    return docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string")).mapInArrow(
        split, schema).select(F.struct(F.col(key).alias("key"), "line").alias("at"), "n",
                              "digest_a", "digest_b", "parity", "prefix")


def full_lines(docs: DataFrame, key: str, text: str, min_words: int) -> DataFrame:
    """``at`` and the whole set ``words`` of every line of at least ``min_words`` words."""

    def split(batches):
        for batch in batches:
            for row, hashes, lines, docs_, numbers in line_words(batch.column(1)):
                size = np.bincount(lines, minlength=len(docs_))
                long = np.flatnonzero(size >= min_words)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row + docs_[long])), pa.array(numbers[long]),
                    lists(short_hashes(hashes), (np.cumsum(size) - size)[long], size[long])],
                    [key, "line", "words"])

    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField(
        "line", T.LongType()), T.StructField("words", T.ArrayType(T.IntegerType()))])
    return docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string")).mapInArrow(
        split, schema).select(F.struct(F.col(key).alias("key"), "line").alias("at"), "words")


def deal_words(sets: DataFrame, buckets: int, min_percent: int, wanted: np.ndarray | None = None
               ) -> DataFrame:
    """The prefix words of all sets, dealt to buckets by word: ``bucket``, ``width``, ``items``.

    ``items`` holds an array of numbers for each word: word, position and whether the line is
    ``open``; key; line and size; and ``width`` numbers of parity bits.  Sets of different size classes meet in the
    class of the smaller one.  A word that very many lines share is dealt to a bucket for
    every two parts of its lines.  With ``wanted`` (sorted), only these words are dealt.
    """
    sample = sets.where(F.pmod(F.xxhash64("at"), F.lit(HOT_SAMPLE)) == 0)
    often = sample.select(F.explode("prefix").alias("word")).where("word != 0").groupBy(
        "word").count().where(F.col("count") * HOT_SAMPLE > HOT).collect()  # one per HOT words
    hot = sorted((r["word"] & 0xFFFFFFFF, -(-r["count"] * HOT_SAMPLE // HOT)) for r in often)
    hot_words = np.array([w for w, _ in hot], np.uint32)
    hot_parts = np.array([n for _, n in hot], np.int64)
    shared = sets.sparkSession.sparkContext.broadcast((hot_words, hot_parts, wanted))

    def deal(batches):
        hot_words, hot_parts, wanted = shared.value
        for batch in batches:
            key, line, n = (np.asarray(batch.column(i)) for i in range(3))
            prefix, parity = batch.column(3), batch.column(4)
            open_ = batch.column(5).to_numpy(zero_copy_only=False)
            sizes, widths = (np.asarray(x.value_lengths()).astype(np.int64) for x in (prefix, parity))
            words = np.asarray(prefix.flatten()).view(np.uint32)
            bits, bits_at = np.asarray(parity.flatten()), np.cumsum(widths) - widths
            owner = np.repeat(np.arange(len(n)), sizes)
            place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            use = words != 0
            if wanted is not None:
                use &= wanted[np.minimum(np.searchsorted(wanted, words), len(wanted) - 1)] == words
            words, owner, place = words[use], owner[use], place[use]
            part, parts = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
            if len(hot_words):
                at = np.minimum(np.searchsorted(hot_words, words), len(hot_words) - 1)
                parts = np.where(hot_words[at] == words, hot_parts[at], 1)
                part = (mix((key * 1000003 + line).astype(np.uint64))[owner]
                        % parts.astype(np.uint64)).astype(np.int64)
                again = np.repeat(np.arange(len(words)), parts)
                other = np.arange(len(again)) - np.repeat(np.cumsum(parts) - parts, parts)
                words, owner, place, part = words[again], owner[again], place[again], part[again]
                part = np.minimum(part, other) << 20 | np.maximum(part, other)
            bucket = (mix(words.astype(np.uint64) + (part.astype(np.uint64) << np.uint64(32)))
                      % np.uint64(buckets)).astype(np.int64)
            for i, width in enumerate(WIDTHS):
                reach = widths >= width
                if i < len(CLASS_WORDS):
                    reach &= min_percent * n <= 100 * CLASS_WORDS[i]
                sketch = np.zeros((len(n), width), np.int64)
                for own in WIDTHS[i:]:
                    rows = np.flatnonzero(reach & (widths == own))
                    if len(rows):
                        sketch[rows] = np.bitwise_xor.reduce(bits[
                            bits_at[rows, None] + np.arange(own)].reshape(-1, own // width, width), 1)
                mine = np.flatnonzero(reach[owner])
                if not len(mine):
                    continue
                mine = mine[np.argsort(bucket[mine], kind="stable")]
                who = owner[mine]
                items = np.column_stack([
                    words[mine].astype(np.int64) << 31 | place[mine] << 1 | open_[who], key[who],
                    line[who] << 31 | n[who], sketch[who]])
                first = np.flatnonzero(np.diff(bucket[mine], prepend=-1))
                ends = np.append(first, len(mine)) * items.itemsize * items.shape[1]
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket[mine][first]), pa.array(np.full(len(first), width)),
                    pa.Array.from_buffers(pa.binary(), len(first), [
                        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(items)])],
                    ["bucket", "width", "items"])

    return sets.select("at.key", "at.line", "n", "prefix", "parity", "open").mapInArrow(
        deal, "bucket long, width long, items binary")


def by_word(items: np.ndarray) -> np.ndarray:
    """The order of items by word, key and line."""
    word, key, line = items[:, 0] >> 31, items[:, 1], items[:, 2] >> 31
    low, n_lines = int(key.min()), int(line.max()) + 1
    if (int(key.max()) - low + 1) * n_lines < 1 << 31:  # one number holds all three
        return np.argsort(word << 31 | (key - low) * n_lines + line)
    return np.lexsort((line, key, word))


def near_lines(items: np.ndarray, min_percent: int, every: bool):
    """Pairs of lines that share a word and may be similar: later, earlier, bits apart.

    For each word, an open line is compared with the earlier ones, the nearest first, until
    one passes; with ``every``, with all of them.
    """
    word, place = items[:, 0] >> 31, items[:, 0] >> 1 & 0x3FFFFFFF
    n = items[:, 2] & 0x7FFFFFFF
    if n.max() < 1 << 23:  # half the memory to read
        n, place = n.astype(np.int32), place.astype(np.int32)
    # A match needs this many common words, and so many must be left from the shared one on.
    need = min_percent * n
    left = (100 + min_percent) * (n - place) - need
    bits = np.ascontiguousarray(items[:, 3:].T)
    new = np.append(True, word[1:] != word[:-1])
    before = np.arange(len(word)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    done = (items[:, 0] & 1) == 0
    order = np.argsort(-before, kind="stable")
    found = []
    back, compact = 0, 1
    while len(order):
        back += 1
        if back == compact:  # from time to time, leave out the lines that are done
            compact *= 2
            order = order[~done[order]]
            depth, my_left, my_need = -before[order], left[order], need[order]
        active = np.searchsorted(depth, -back, "right")
        if not active:
            break
        later = order[:active]
        earlier = later - back
        fits = np.flatnonzero((my_left[:active] >= need[earlier]) & (left[earlier] >= my_need[:active]))
        fits = fits[~done[later[fits]]]
        later, earlier = later[fits], earlier[fits]
        most = (100 - min_percent) * (n[later] + n[earlier]) // (100 + min_percent)
        apart = np.zeros(len(later), np.int64)
        for part in bits:
            apart += np.bitwise_count((part[later] ^ part[earlier]).view(np.uint64))
            near = np.flatnonzero(apart <= most)
            later, earlier, most, apart = later[near], earlier[near], most[near], apart[near]
        # Lines whose key and number are the same are one line, dealt twice.
        near = (items[later, 1] != items[earlier, 1]) | (
            items[later, 2] >> 31 != items[earlier, 2] >> 31)
        if near.any():
            found.append((later[near], earlier[near], apart[near]))
            if not every:
                done[later[near]] = True
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3


def possible_pairs(sets: DataFrame, min_percent: int, every: bool = False,
                   wanted: np.ndarray | None = None) -> DataFrame:
    """``later``, ``earlier`` and ``apart`` of lines that may be similar; the later one is open.

    For each word of its prefix, a line gets the nearest earlier line that may be similar, if
    there is one; with ``every``, all of them.  ``wanted`` are the words of open lines, if few.
    """
    total = sets.agg(F.sum(F.size("prefix"))).first()[0] or 0

    def compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in rows:
            width = 3 + batch.column("width")[0].as_py() if len(batch) else 3
            parts += [np.frombuffer(x.as_buffer(), np.int64).reshape(-1, width)
                      for x in batch.column("items")]
        items = np.concatenate(parts)
        del parts
        items = items[by_word(items)]
        later, earlier, apart = near_lines(items, min_percent, every)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for at in (later, earlier) for x in (items[at, 1], items[at, 2] >> 31)]
            + [pa.array(apart)], ["key", "line", "earlier_key", "earlier_line", "apart"])

    return deal_words(sets, max(MIN_BUCKETS, -(-total // BUCKET)), min_percent, wanted).groupBy(
        "bucket", "width").applyInArrow(
        compare, "key long, line long, earlier_key long, earlier_line long, apart long").select(
        F.struct("key", "line").alias("later"),
        F.struct(F.col("earlier_key").alias("key"), F.col("earlier_line").alias("line")).alias(
            "earlier"), "apart")


def similar(pairs: DataFrame, docs: DataFrame, min_words: int, min_percent: int) -> DataFrame:
    """The distinct ``later`` lines of the saved pairs (``later``, ``earlier``) that are similar."""
    wanted = saved(pairs.select(F.col("later").alias("at")).union(pairs.select("earlier")).distinct(),
                   "lines-to-confirm")
    keys = saved(wanted.select("at.key").distinct(), "texts-to-confirm")
    full = full_lines(docs.join(small_side(keys), "key", "left_semi"), "key", "text", min_words)
    sets = saved(full.join(small_side(wanted), "at", "left_semi").select(
        "at", F.array_distinct("words").alias("words")), "line-words")
    both = F.size(F.array_intersect("x", "y"))
    return pairs.join(sets.select(F.col("at").alias("later"), F.col("words").alias("x")), "later"
                      ).join(sets.select(F.col("at").alias("earlier"), F.col("words").alias("y")),
                             "earlier").where(
        100 * both >= min_percent * (F.size("x") + F.size("y") - both)).select("later").distinct()


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   min_words: int = MIN_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``key`` and ``lines``: the numbers (from 0) of its lines that repeat an earlier line.

    Earlier is a smaller key, or a smaller number in one text.  A line counts as
    repeated if any earlier line has ``min_percent`` percent similarity, so the
    first line of every group stays.  Lines of fewer than ``min_words`` different
    words are similar by chance, so they must have the same words in the same order.
    Lines without words separate paragraphs and stay, as do rows without a key.
    """
    docs = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias(
        "text")).where(F.col("key").isNotNull())
    kind = docs.schema["key"].dataType
    if isinstance(kind, T.IntegralType):
        return repeats(docs.withColumn("key", F.col("key").cast("long")), min_words, min_percent
                       ).select(F.col("key").cast(kind).alias(key), "lines")
    # Other keys are numbered in their order.
    numbers = saved(docs.select(F.col("key").alias("name")).distinct().sort("name").withColumn(
        "key", F.monotonically_increasing_id()), "key-numbers")
    numbered = docs.withColumnRenamed("key", "name").join(small_side(numbers), "name")
    return repeats(numbered.select("key", "text"), min_words, min_percent).join(
        numbers, "key").select(F.col("name").alias(key), "lines")


def repeats(docs: DataFrame, min_words: int, min_percent: int) -> DataFrame:
    """``repeated_lines`` of ``key``, a long, and ``text``."""
    lines = saved(line_sets(docs, "key", "text", min_words, min_percent), "line-sets")
    digest = ["n", "digest_a", "digest_b"]
    # Equal sets are one set, found where it occurs first.  Short lines need no more than that.
    equal = saved(lines.groupBy(*digest).agg(F.min("at").alias("first"), F.count("*").alias(
        "copies")).where("copies > 1").drop("copies"), "equal-line-sets")
    sets = lines.where(F.col("n") >= min_words).join(small_side(equal), digest, "left").where(
        F.col("first").isNull() | (F.col("first") == F.col("at"))).drop("first")

    # Most lines that may repeat another do so: one earlier line is enough to show it.
    pairs = saved(possible_pairs(sets.withColumn("open", F.lit(True)), min_percent).groupBy("later").agg(
        F.min(F.struct("apart", "earlier")).alias("best")).select("later", "best.earlier"),
        "nearest-lines")
    found = saved(similar(pairs, docs, min_words, min_percent), "similar-lines")

    # The others are compared with every earlier line that shares a word of the prefix.
    open_ = saved(pairs.select("later").join(small_side(found), "later", "left_anti"), "open-lines")
    if not open_.isEmpty():
        sets = sets.join(small_side(open_.withColumnRenamed("later", "at").withColumn(
            "open", F.lit(True))), "at", "left").withColumn("open", F.col("open").isNotNull())
        words = saved(sets.where("open").select(F.explode("prefix").alias("word")).where(
            "word != 0").distinct(), "open-words")
        wanted = None  # all, if they are too many to send to every task
        if words.count() <= MAX_BROADCAST_ROWS:
            wanted = np.sort(np.asarray(words.toArrow().column(0)).view(np.uint32))
        pairs = saved(possible_pairs(sets, min_percent, True, wanted).select(
            "later", "earlier").distinct(), "line-pairs")
        found = found.union(similar(pairs, docs, min_words, min_percent))

    copies = lines.select("at", *digest).join(small_side(equal), digest)
    # The copies after a set's first line go, and that line too if an earlier one is like it.
    gone = copies.where(F.col("at") != F.col("first")).select("at").union(
        found.select("later")).distinct()
    return gone.groupBy(F.col("at.key").alias("key")).agg(
        F.sort_array(F.collect_set("at.line")).alias("lines"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        removed: str | None = None, **limits: int) -> DataFrame:
    """The documents without their repeated lines; all other columns unchanged.

    With ``removed``, a column of that name lists the numbers of the removed
    lines.  Rows that repeat a key lose the same lines.  NULL texts stay NULL.
    """
    gone = saved(repeated_lines(docs, key, text, **limits).select(
        F.col(key).alias("_key_of_lines"), F.col("lines").alias("_repeated_lines")), "repeated-lines")
    if (gone.agg(F.sum(F.size("_repeated_lines"))).first()[0] or 0) <= MAX_BROADCAST_ROWS:
        gone = F.broadcast(gone)  # so that the texts need no shuffle
    joined = docs.join(gone, docs[key] == gone["_key_of_lines"], "left")
    rest = F.when(F.col("_repeated_lines").isNull(), F.col(f"`{text}`")).otherwise(F.array_join(
        F.filter(F.split(F.col(f"`{text}`"), "\n"), lambda _, i: ~F.array_contains(
            "_repeated_lines", i.cast("long"))), "\n"))
    columns = [rest.alias(c) if c == text else docs[f"`{c}`"] for c in docs.columns]
    if removed:
        columns.append(F.coalesce("_repeated_lines", F.array().cast("array<long>")).alias(removed))
    return joined.select(*columns)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated lines, and which lines were removed."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs, removed="removed_lines")
