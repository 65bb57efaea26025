"""Benchmark decontamination with a positional inverted index.

The index stores postings of training words: ``(term, doc_id, position)`` and the
words around the position.  A test phrase is looked up by its rarest word in the
corpus.  The postings of its other words, shifted by their offset in the phrase,
must then hold the same place; the words around the posting answer that without
a join over the long lists of frequent words.  Only words that are the rarest of
some phrase are stored, so the index stays far smaller than the corpus.

Words are runs of digits, ASCII letters and non-ASCII characters, A-Z folded to a-z.
All work is done by built-in functions of Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved, small_side

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PHRASE = 13


def words(text: Column) -> Column:
    """The words of a text in order; an empty string may stand first and last."""
    text = F.coalesce(text, F.lit(""))
    # lower() also folds other scripts, so it serves only for pure ASCII texts.
    folded = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))
    return F.split(folded, WORD_BREAK)


def word_count(found: Column) -> Column:
    """The number of words in the result of ``words``."""
    last = F.get(found, F.size(found) - 1)
    return (F.size(found) - (F.get(found, F.lit(0)) == "").cast("int")
            - ((F.size(found) > 1) & (last == "")).cast("int")).cast("long")


def phrases(items: DataFrame, key: str = "item_id", text: str = "text",
            length: int = PHRASE) -> DataFrame:
    """Every run of ``length`` words of each item, as ``key`` and ``phrase``.

    An item with fewer words, but not none, is one phrase.  Items without a key are left out.
    """
    found = items.where(F.col(key).isNotNull()).select(
        F.col(key), F.array_remove(words(F.col(text)), "").alias("w")).where(F.size("w") > 0)
    return found.select(key, "w", F.explode(F.sequence(
        F.lit(1), F.greatest(F.lit(1), F.size("w") - (length - 1)))).alias("i")).select(
        key, F.slice("w", F.col("i"), length).alias("phrase")).distinct()


def with_rarest_term(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Distinct phrases with their rarest word in ``docs`` (``term``) and its ``offset``.

    ``docs`` has a column ``w`` of words.  A phrase with a word that no document
    holds cannot match and is left out.
    """
    terms = saved(found.select("phrase").distinct().select(
        "phrase", F.posexplode("phrase").alias("offset", "term")), "phrase-terms")
    vocabulary = saved(terms.select("term").distinct(), "phrase-vocabulary")
    counts = docs.select(F.explode("w").alias("term")).join(
        small_side(vocabulary), "term").groupBy("term").count()
    rank = Window.partitionBy("phrase").orderBy(F.col("n"), F.col("term"), F.col("offset"))
    counts = saved(vocabulary.join(counts, "term", "left").select(
        "term", F.coalesce("count", F.lit(0)).alias("n")), "term-counts")
    return terms.join(small_side(counts), "term").withColumn("r", F.row_number().over(rank)).where(
        "r = 1 and n > 0").select("phrase", "term", "offset")


def build_index(docs: DataFrame, terms: DataFrame, key: str, reach: int = PHRASE - 1) -> DataFrame:
    """Store the postings of ``terms`` in ``docs`` with up to ``reach`` words on either side.

    Returns ``term``, ``key``, ``position``, ``around`` (words) and ``at`` (the
    place of the term in ``around``, from 0).
    """
    first = F.greatest(F.lit(0), F.col("position") - reach)
    return saved(docs.select(key, "w", F.posexplode("w").alias("position", "term")).join(
        small_side(terms), "term").select(
        "term", key, "position", (F.col("position") - first).alias("at"),
        F.slice("w", first + 1, F.col("position") - first + 1 + reach).alias("around")),
        "postings")


def phrase_matches(index: DataFrame, looked_up: DataFrame, key: str) -> DataFrame:
    """Every exact occurrence of a phrase: ``key``, ``phrase``, ``start`` and ``length``."""
    begins = F.col("at") - F.col("offset")
    return index.join(small_side(looked_up), "term").where((begins >= 0) & (
        F.slice("around", F.greatest(begins, F.lit(0)) + 1, F.size("phrase")) == F.col("phrase"))
    ).select(key, "phrase", (F.col("position") - F.col("offset")).alias("start"),
             F.size("phrase").alias("length"))


def proximity_matches(index: DataFrame, looked_up: DataFrame, key: str) -> DataFrame:
    """Places where all words of a phrase stand around its rarest one, in any order.

    How far around is the ``reach`` that the index was built with.
    """
    return index.join(small_side(looked_up), "term").where(
        F.size(F.array_except("phrase", "around")) == 0).select(key, "phrase", "position")


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id",
                  item_key: str = "item_id", text: str = "text",
                  min_percent: int = 5) -> DataFrame:
    """Per document, how much of it is benchmark text.

    Returns ``key``, ``n_words``, ``n_hit`` (words inside an occurrence of any
    phrase), ``items`` (sorted ids, as strings, of items with phrases in it) and
    ``contaminated`` (at least ``min_percent`` percent of the words are hit).
    Rows that repeat a key are searched one by one and reported as one document
    with the words of all; rows without a key are reported with no hits.
    """
    # A repeated key gets one id per text, so that positions of two texts never mix.
    numbered = docs.select(F.col(key), F.xxhash64(text).alias("version"),
                           words(F.col(text)).alias("w"))
    rows = numbered.select(F.struct(key, "version").alias("row"), "w")
    found = saved(phrases(items, item_key, text), "phrases")
    looked_up = saved(with_rarest_term(found, rows), "rarest-terms")
    index = build_index(rows.where(F.col("row")[key].isNotNull()),
                        saved(looked_up.select("term").distinct(), "index-terms"), "row")
    matches = saved(phrase_matches(index, looked_up, "row"), "phrase-matches")

    # Words under overlapping occurrences count once: each start adds what the last left free.
    spans = F.sort_array(F.collect_set(F.struct("start", "length")))
    reached = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                          lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(
            a["end"], s["start"]))).alias("n"),
        F.greatest(a["end"], s["start"] + s["length"]).alias("end")))
    # Equal rows share a version.  One row matches each of its spans once, so the matches per
    # span are the number of equal rows, each of which has these hits.
    copies = (F.col("n_matches") / F.size("spans")).cast("long")
    hits = matches.groupBy("row").agg(spans.alias("spans"), F.count("*").alias("n_matches")).select(
        F.col("row")[key].alias(key), (reached["n"] * copies).alias("n")).groupBy(key).agg(
        F.sum("n").alias("n_hit"))
    in_items = matches.select(F.col("row")[key].alias(key), "phrase").distinct().join(
        small_side(found), "phrase").groupBy(key).agg(F.sort_array(F.collect_set(
            F.col(item_key).cast("string"))).alias("items"))
    sizes = rows.select(F.col("row")[key].alias(key), word_count(F.col("w")).alias("n"))
    sizes = sizes.groupBy(key).agg(F.sum("n").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return sizes.join(hits.join(in_items, key), key, "left").select(
        key, "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that are not contaminated, columns unchanged."""
    bad = contamination(docs, items, key).where("contaminated").select(F.col(key).alias("_bad"))
    return docs.join(bad, docs[key] == bad["_bad"], "left_anti")


def benchmark_hits(spark, tables_dir: str) -> DataFrame:
    """Every document with its benchmark words, the items they come from and a verdict."""
    found = contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated")
