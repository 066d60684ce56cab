"""Small document tables that tests build, odd rows included."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, size string, id string, group int, "
    "_id int, _found int, _new int, _gone int, _cut int, _dropped int, copies int, kept int"
)


def documents(spark, texts, sources=None):
    """Rows with the given texts, and extra columns whose names operators also use inside."""
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, None, s, None, "x", "y", None, *range(8)) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def stored_documents(folder: str, name: str = "documents") -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def odd_texts() -> list[str | None]:
    """Null, empty, blank, very long and repeated texts, non-ASCII letters and control characters."""
    random.seed(3)
    long = " ".join(random.choice(["alpha", "beta", "gamma", "délta", "日本"]) for _ in range(60_000))
    return [None, "", " \t\n\x0b\x0c\r ", "one", "one", " o ne", "ÀÉ x y", "\x00a\x1fb", long, long + " ", None, "it's 12 o'clock!!  ok"]
