"""Small document tables for the corpus tests; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Extra columns named like those that operators add or use inside.
CLASHES = ("doc", "size", "copies", "id", "data", "score", "fingerprint", "component_id", "first", "piece", "label", "host")

ODD = [
    (1, None, "en", "a", 0),
    (2, "", None, None, None),
    (3, " \t\n ", "en", "a", 4),
    (4, "The same few words, twice over in this table.", "en", "a", 45),
    (5, "The same few words, twice over in this table.", "en", "b", 45),
    (5, "The same few words, twice over in this table.", "en", "b", 45),
    (6, "é ü ß 漢字 😀 \x00 end", "de", None, 16),
    (7, "word " * 30_000, "en", "b", 150_000),
    (None, "A row without an id.", None, "c", 20),
]


def documents(spark: SparkSession, rows: list[tuple], clashing: bool = False) -> DataFrame:
    """`rows` as a table; short ones are (doc_id, text)."""
    full = [(*r, "en", "a", len(r[1] or "")) if len(r) == 2 else r for r in rows]
    docs = spark.createDataFrame(full, SCHEMA)
    if clashing:
        docs = docs.selectExpr("*", *[f"'kept' AS {c}" for c in CLASHES])
    return docs


def random_text(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))
