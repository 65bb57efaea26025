"""Small documents made up for these tests, odd ones included."""

from __future__ import annotations

import os
import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"
WORDS = [a + b for a in ("ba", "ké", "Lo", "mu", "ñi", "ta") for b in ("", "n", "rin", "s", "tö")]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "", ",", ".\n"]) for _ in range(n))


def edited(text: str, seed: int, n: int) -> str:
    """The text with ``n`` words replaced."""
    r, words = random.Random(seed), text.split(" ")
    for i in r.sample(range(len(words)), n):
        words[i] = f"new{r.randrange(1000)}"
    return " ".join(words)


def documents(spark):
    """Copies, edited copies, ties, a very long text, empty and NULL cells, a clashing column."""
    base = prose(1, 120)
    texts = [base, base, prose(2, 80), prose(3, 6), "one two", "One TWO", "", None, " \n\t ",
             prose(4, 30_000), *[edited(base, s, 1 + s % 7) for s in range(30)],
             *[prose(s, 60) for s in range(10, 30)], "Ä ä * a\n* a\n\n* a", "x " * 40]
    rows = [(i, t, "en" if i % 3 else None, "s", None if t is None else len(t), "own")
            for i, t in enumerate(texts)]
    rows.append(rows[2])  # a repeated row
    rows.append((None, prose(5, 40), "en", None, None, None))
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def table(spark, folder: str, name: str):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
