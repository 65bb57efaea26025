"""URL filters: rules first, then naive Bayes over the words in host and path.

Hosts run words together (``cheappills``).  A unigram model, counted over the words
of all pages, splits each part of a host into its likeliest words (Viterbi).
Multinomial naive Bayes then scores the words of host and path.  It learns from
the hosts themselves: those with a word of ``SEED_WORDS`` are examples to block, all
others examples to allow, so that words seen with the seeds count as well.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved

# Words that mark hosts of advertising, spam, gambling, drugs and adult content.
SEED_WORDS = ["ads", "adult", "bet", "bets", "casino", "pills", "poker", "porn", "sex", "spam",
              "viagra", "xxx"]
MAX_WORD = 20
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # letters of all scripts make words


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z folded) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or NULLs.

    A rule such as ``("block", "example.com/en/")`` fits its host, all subdomains,
    and paths that start with its path.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        of_host, _, of_path = text.partition("/")
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith("/" + of_path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def segment(part: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest split of ``part`` into words; unknown ones cost ten times more per letter."""
    best = [(0.0, 0)] + [(-math.inf, 0)] * len(part)
    for end in range(1, len(part) + 1):
        for start in range(max(0, end - MAX_WORD), end):
            n = counts.get(part[start:end], 0)
            score = math.log(n / total) if n else -math.log(total) - math.log(10) * (end - start)
            if best[start][0] + score > best[end][0]:
                best[end] = (best[start][0] + score, start)
    words, end = [], len(part)
    while end:
        words.append(part[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def host_words(hosts: DataFrame, text: DataFrame) -> DataFrame:
    """``host`` and its ``words``.  ``hosts`` has distinct hosts; ``text`` one column of text.

    Each part of a host gets only the counts of its own substrings, so no
    dictionary is sent around, however many words the text has.
    """
    parts = saved(hosts.select("host", F.posexplode(F.split(F.lower("host"), WORD_BREAK)).alias(
        "i", "part")).where("part != ''"), "host-parts")
    distinct = parts.select("part").distinct()
    spans = distinct.select("part", F.explode(F.sequence(F.lit(1), F.length("part"))).alias("a")
                            ).select("part", "a", F.explode(F.sequence(F.lit(1), F.least(
        F.lit(MAX_WORD), F.length("part") - F.col("a") + 1))).alias("n")).select(
        "part", F.expr("substring(part, a, n)").alias("word")).distinct()
    counts = saved(text.select(F.explode(F.split(F.lower(text.columns[0]), WORD_BREAK)).alias(
        "word")).where("length(word) > 1").groupBy("word").count(), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 1

    def split(batches):
        for batch in batches:
            known = [{x["word"]: x["count"] for x in row if x["count"]}
                     for row in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [segment(p, k, total) for p, k in zip(batch.column(0).to_pylist(), known)],
                pa.list_(pa.string()))], ["part", "words"])

    words = spans.join(counts, "word", "left").groupBy("part").agg(F.collect_list(F.struct(
        "word", "count")).alias("known")).mapInArrow(split, "part string, words array<string>")
    return parts.join(words, "part").groupBy("host").agg(F.flatten(F.transform(F.sort_array(
        F.collect_list(F.struct("i", "words"))), lambda x: x["words"])).alias("words"))


def judged(pages: DataFrame, rules: list[tuple[str, str]], key: str = "page_id", url: str = "url",
           text: str = "html") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every row.

    The rule's verdict counts where one fits, else that of naive Bayes, in which
    an unknown or empty URL is allowed.
    """
    host, path = host_and_path(F.col(url))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    rows = pages.select(key, host.alias("host"), path.alias("path"))
    urls = rows.where("host != '' or path != ''").groupBy("host", "path").agg(F.count("*").alias("n"))
    words = host_words(rows.select("host").distinct(), pages.select(text))
    # Numbers in paths are all the same word.
    in_path = F.filter(F.split(F.regexp_replace(F.lower("path"), "[0-9]+", "0"), WORD_BREAK),
                       lambda x: x != "")
    seeds = F.array(*map(F.lit, SEED_WORDS))
    # A host may have no words, and its paths count all the same.
    urls = saved(urls.join(words, "host", "left").withColumn("words", F.coalesce(
        "words", F.array().cast("array<string>"))).select(
        "host", "path", "n", F.arrays_overlap("words", seeds).cast("int").alias("bad"),
        F.concat("words", in_path).alias("words")), "url-words")
    tokens = urls.select("host", "path", "n", "bad", F.explode("words").alias("word"))
    seen = saved(tokens.groupBy("word").agg(
        F.sum(F.col("n") * F.col("bad")).alias("bad"),
        F.sum(F.col("n") * (1 - F.col("bad"))).alias("good")), "url-word-counts")
    sums = seen.agg(F.sum("bad"), F.sum("good"), F.count("*")).first()
    prior = urls.agg(F.sum(F.col("n") * F.col("bad")), F.sum("n")).first()
    bad, good, size = (x or 0 for x in sums)
    odds = math.log(((prior[0] or 0) + 1) / ((prior[1] or 0) - (prior[0] or 0) + 1))
    weight = F.log((F.col("bad") + 1) / (bad + size + 1)) - F.log(
        (F.col("good") + 1) / (good + size + 1))
    scores = tokens.drop("bad").join(seen.select("word", weight.alias("w")), "word").groupBy(
        "host", "path").agg((F.sum("w") + odds).alias("score"))
    return rows.join(scores, ["host", "path"], "left").select(
        key, "host", "path", rule.alias("rule"), F.coalesce(verdict, F.when(
            F.col("score") > 0, "block").otherwise("allow")).alias("verdict"))


RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/")]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block each page by its URL."""
    return judged(spark.read.parquet(f"{tables_dir}/pages.parquet"), RULES)
