"""Quality rules: a decision list learned by sequential covering.

Every text is measured once with built-in functions (``measured``).  From the
rows that carry a label, ``learn_rules`` grows conjunctions of thresholds that
cover bad texts and few good ones, prunes each on rows that it was not grown
on, and goes on with what is left uncovered.  ``DecisionList.keeps`` is the
result as one Spark conditional expression, in the order of the rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved

SPACES = r"\x20\x09-\x0D"
WINDOW = 5

# What rules may test: signs of junk as shares of the whole text.  Plain length is
# left to the base limits, since good texts of some languages have longer words.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks"]


def measured(docs: DataFrame, text: str = "text", into: str = "statistics",
             keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) and a struct ``into`` of text statistics.

    * ``n_words``, ``word_chars``: runs of non-space characters and their code points;
    * ``n_symbols``: characters out of ``#*$%&|<>``; ``n_marks``: ``!`` and ``?``;
    * ``n_dup_lines``: lines with a word that equal an earlier line;
    * ``n_repeat_words``: words inside a window of five words that occurs twice or more.

    A NULL or empty text has zeros.  Other columns pass through under any name,
    except one called ``into``, which is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != into]
    spaces = " \t\n\x0b\f\r"
    # The text's own columns travel in one struct, so no helper can clash with them.
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("t"))
    rows = rows.withColumn("w", F.split(F.btrim("t", F.lit(spaces)), f"[{SPACES}]+"))
    rows = rows.withColumn("w", F.when(F.get("w", F.lit(0)) != "", F.col("w")).otherwise(
        F.array().cast("array<string>")))
    rows = rows.select(
        "kept", "w",
        F.filter(F.split("t", "\n"), lambda x: F.btrim(x, F.lit(spaces)) != "").alias("lines"),
        F.length(F.regexp_replace("t", r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.length(F.regexp_replace("t", r"[^!?]+", "")).alias("n_marks"))
    starts = F.when(F.size("w") >= WINDOW, F.sequence(F.lit(0), F.size("w") - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    rows = rows.select(
        "kept", "n_symbols", "n_marks",
        F.size("w").alias("n_words"), F.length(F.array_join("w", "")).alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform(starts, lambda i: F.xxhash64(
            *[F.get("w", i + k) for k in range(WINDOW)])).alias("windows"))
    # Only texts with a repeated window pay for the sort that finds where it repeats.
    rows = rows.withColumn("by_hash", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    rows = rows.withColumn("at", F.sort_array(F.transform(
        F.filter("by_hash", lambda x, k: x["h"].eqNullSafe(F.get("by_hash", k - 1)["h"])
                 | x["h"].eqNullSafe(F.get("by_hash", k + 1)["h"])), lambda x: x["i"])))
    repeated = F.aggregate(
        F.transform("at", lambda x, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get("at", k + 1) - x, F.lit(WINDOW)))),
        F.lit(0), lambda total, x: total + x)
    rows = rows.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0)))
    return rows.select(
        *[F.col("kept")[c].alias(c) for c in keep],
        F.struct(*[F.col(s).cast("long").alias(s) for s in STATISTICS]).alias(into))


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold`` or, with ``above`` false, ``feature < threshold``."""

    feature: str
    above: bool
    threshold: float
    bin: int

    def on_bins(self) -> Column:
        return F.col(self.feature) >= self.bin if self.above else F.col(self.feature) < self.bin

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.6g}"


@dataclass
class DecisionList:
    """Ordered rules; a text is bad if all conditions of any rule hold."""

    rules: list[list[Condition]] = field(default_factory=list)

    def keeps(self, statistics: str = "statistics") -> Column:
        """True for texts that no rule rejects, as one ordered conditional expression."""
        values = {k: F.expr(_on_struct(v, statistics)) for k, v in FEATURES.items()}
        verdict = None
        for rule in self.rules:
            holds = F.lit(True)
            for c in rule:
                holds &= values[c.feature] >= c.threshold if c.above else values[
                    c.feature] < c.threshold
            verdict = F.when(holds, False) if verdict is None else verdict.when(holds, False)
        return F.lit(True) if verdict is None else verdict.otherwise(True)

    def __str__(self) -> str:
        return "\n".join("reject if " + " and ".join(map(str, r)) for r in self.rules)


def _on_struct(expression: str, statistics: str) -> str:
    for s in STATISTICS:
        expression = expression.replace(s, f"`{statistics}`.{s}")
    return expression


def learn_rules(stats: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
                statistics: str = "statistics", n_bins: int = 64, max_rules: int = 12,
                max_conditions: int = 4, min_precision: float = 0.98,
                min_cover: int = 3) -> DecisionList:
    """Learn a decision list that rejects texts labelled 0 and spares those labelled 1.

    ``stats`` comes from ``measured``.  All labelled rows count; rows without a
    key or label are left out, and without any bad row the list is empty.  Only
    counts per feature and bin reach the driver (at most features * bins rows).
    """
    known = labels.where(F.col(label).isNotNull()).select(
        F.col(key).alias("k"), (F.col(label) == 0).cast("int").alias("bad"))
    rows = saved(stats.select(F.col(key).alias("k"), *[
        F.expr(_on_struct(v, statistics)).alias(f) for f, v in FEATURES.items()]).join(known, "k"),
        "labelled-statistics")
    quantiles = [i / n_bins for i in range(1, n_bins)]
    row = rows.agg(*[F.percentile_approx(f, quantiles, 10_000).alias(f) for f in FEATURES],
                   *[F.percentile_approx(F.when(F.col("bad") == 1, F.col(f)), quantiles,
                                         10_000).alias(f"{f}_bad") for f in FEATURES]).first()
    cuts = {f: sorted({*(row[f] or ()), *(row[f"{f}_bad"] or ())}) for f in FEATURES}
    binned = [_bin(f, cuts[f]).alias(f) for f in FEATURES]
    # Equal rows of bins are one row of counts; every later pass reads only this table.
    grid = saved(rows.select(*binned, "bad", (F.crc32(F.col("k").cast("string")) % 3 == 0)
                             .alias("held")).groupBy(*FEATURES, "held").agg(
        F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")), "label-counts")
    found = DecisionList()
    left = grid
    while len(found.rules) < max_rules:
        grown = _grow(left.where("not held"), cuts, max_conditions)
        # The pruned rule if it is precise enough on all rows, else the whole one.
        for rule in (_prune(left.where("held"), grown), grown):
            holds = F.lit(bool(rule))
            for c in rule:
                holds &= c.on_bins()
            bad, good = (x or 0 for x in left.where(holds).agg(F.sum("bad"), F.sum("good")).first())
            if bad >= min_cover and bad >= min_precision * (bad + good):
                break
        else:
            break
        found.rules.append(rule)
        left = left.where(~holds)
    return found


def _bin(feature: str, cuts: list[float]) -> Column:
    """How many of the thresholds the feature reaches."""
    return F.size(F.filter(F.lit(cuts).cast("array<double>"), lambda c: c <= F.col(feature)))


def _grow(rows: DataFrame, cuts: dict[str, list[float]], max_conditions: int) -> list[Condition]:
    """Add the condition of greatest information gain until no good row is covered."""
    rule: list[Condition] = []
    while len(rule) < max_conditions:
        counts = rows.select(F.explode(F.array(*[
            F.struct(F.lit(f).alias("f"), F.col(f).alias("b")) for f in FEATURES])).alias("x"),
            "bad", "good").groupBy("x.f", "x.b").agg(
            F.sum("bad").alias("bad"), F.sum("good").alias("good")).collect()
        by: dict[str, dict[int, tuple[int, int]]] = {f: {} for f in FEATURES}
        for c in counts:
            by[c["f"]][c["b"]] = (c["bad"], c["good"])
        bad, good = (sum(x[i] for x in by["repeat_share"].values()) for i in (0, 1))
        if not bad or not good:
            break
        best, most = None, 1e-9
        for f, bins in by.items():
            below = [0, 0]
            for b in range(1, len(cuts[f]) + 1):
                below = [below[i] + bins.get(b - 1, (0, 0))[i] for i in (0, 1)]
                for above, (p, n) in ((True, (bad - below[0], good - below[1])), (False, below)):
                    if p and (gain := p * (math.log2(p / (p + n))
                                           - math.log2(bad / (bad + good)))) > most:
                        best, most = Condition(f, above, cuts[f][b - 1], b), gain
        if best is None:
            break
        rule.append(best)
        rows = rows.where(best.on_bins())
    return rule


def _prune(rows: DataFrame, rule: list[Condition]) -> list[Condition]:
    """The shortest beginning of the rule that does best on rows held out from growing."""
    if not rule:
        return rule
    sums, holds = [], F.lit(True)
    for c in rule:
        holds &= c.on_bins()
        sums += [F.sum(F.when(holds, F.col(x)).otherwise(0)) for x in ("bad", "good")]
    row = [x or 0 for x in rows.agg(*sums).first()]
    worth = [(row[2 * i] - row[2 * i + 1]) / max(1, row[2 * i] + row[2 * i + 1])
             for i in range(len(rule))]
    return rule[:worth.index(max(worth)) + 1] if any(row) else rule


def filter_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """The documents that the base limits and the learned rules keep, columns unchanged."""
    into = "statistics"
    while into in docs.columns:
        into += "_"
    stats = saved(measured(docs, text, into), "measured-documents")
    rules = learn_rules(stats.where(~base_failed(into)), labels, key, statistics=into)
    return stats.where(~base_failed(into) & rules.keeps(into)).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def base_failed(statistics: str = "statistics", min_words: int = 10,
                max_repeat_percent: int = 20) -> Column:
    """Fixed limits: too few words, or too many words inside repeated windows."""
    s = F.col(statistics)
    return (s["n_words"] < min_words) | (
        100 * s["n_repeat_words"] > max_repeat_percent * s["n_words"])


def quality_verdicts(spark, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with rules learned from ``labels``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    stats = saved(measured(docs, keep=["doc_id"]), "document-statistics")
    rules = learn_rules(stats.where(~base_failed()), labels)
    return stats.select("doc_id", *[F.col("statistics")[s].alias(s) for s in STATISTICS[:5]],
                        base_failed().alias("base_failed"),
                        (~base_failed() & rules.keeps()).alias("kept"))
