"""Passages of test items found in documents by winnowed fingerprints.

Of every few neighbouring word runs the one of least hash is a fingerprint. Two texts that share a passage as long as a
window choose the same fingerprint in it, so documents are only read closely where a fingerprint of theirs is also one
of the items'. There the hit is extended both ways to whole windows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.storage import cut_lineage
from taxilens.llm.terms import item_blocks, number_terms
from taxilens.llm.words import mix

#: Words in a run that is hashed for fingerprints.
RUN_WORDS = 5
#: Words of documents that are searched at once.
BATCH_WORDS = 1 << 20

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", _SPANS), ("items", pa.list_(pa.string()))])


def hash_runs(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for each run of ``size`` numbered words that begins at ``starts``."""
    runs = np.full(len(starts), size, dtype=np.uint64)
    for i in range(size):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + words[starts + i].astype(np.uint64))
    return runs


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of hashes that are the least in some ``window`` of neighbouring ones."""
    if len(hashes) < window:
        return np.empty(0, dtype=np.int64)
    least = reduce(np.minimum, [hashes[i : len(hashes) - window + 1 + i] for i in range(window)])
    edge = np.zeros(window - 1, dtype=hashes.dtype)
    least = np.concatenate((edge, least, edge))
    # No least hash of a window around a place is above the place's own, so the highest of them shows if it was chosen.
    return np.flatnonzero(reduce(np.maximum, [least[i : len(hashes) + i] for i in range(window)]) == hashes)


class ItemWindows:
    """All windows of some items' words, ready to be found in documents."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window, self.names, self.numbers = window, sorted({i for i, _ in items}), {}
        name_at = {name: i for i, name in enumerate(self.names)}
        texts = defaultdict(list)
        for name, text in items:
            known = _Growing(self.numbers)
            words = number_terms(text, known)
            if len(words):
                texts[min(len(words), window)].append((name_at[name], words))
        marks, self.tables, self.openers = [np.empty(0, np.uint64)], {}, {}
        for size, members in texts.items():
            keys, owners = [], []
            for owner, words in members:
                keys.append(np.unique(hash_runs(words, np.arange(len(words) - size + 1), size)))
                owners.append(np.full(len(keys[-1]), owner))
                if size == window:
                    runs = hash_runs(words, np.arange(len(words) - RUN_WORDS + 1), RUN_WORDS)
                    marks.append(runs[winnow(runs, window - RUN_WORDS + 1)])
            keys, owners = np.concatenate(keys), np.concatenate(owners)
            order = np.argsort(keys, kind="stable")
            distinct, firsts = np.unique(keys[order], return_index=True)
            self.tables[size] = distinct, np.append(firsts, len(keys)), owners[order]
            if size < window:
                # The last place stands for words that no item holds.
                self.openers[size] = np.zeros(len(self.numbers) + 1, dtype=bool)
                self.openers[size][[words[0] for _, words in members]] = True
        self.marks = np.unique(np.concatenate(marks))

    def _starts(self, words: np.ndarray, size: int) -> np.ndarray:
        """Places where a window of this size may begin."""
        if size < self.window:
            starts = np.flatnonzero(self.openers[size][words])
        else:
            runs = hash_runs(words, np.arange(max(len(words) - RUN_WORDS + 1, 0)), RUN_WORDS)
            reach = self.window - RUN_WORDS + 1
            marks = winnow(runs, reach)
            hits = marks[np.isin(runs[marks], self.marks)]
            starts = np.unique(hits[:, None] - np.arange(reach))
        return starts[(starts >= 0) & (starts + size <= len(words))]

    def find(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each window size: the places where windows stand, the size, and per place a slice of item numbers."""
        for size, (keys, firsts, owners) in self.tables.items():
            starts = self._starts(words, size)
            found = hash_runs(words, starts, size)
            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            same = keys[at] == found
            yield starts[same], size, firsts[at[same]], firsts[at[same] + 1], owners

    def search(self, texts: list[np.ndarray]) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
        """Per text of numbered words: how many words it has, the spans that windows cover, and the items they are of."""
        # A word of no item between two texts keeps windows from reaching over.
        lengths = np.array([len(t) + 1 for t in texts])
        words = np.concatenate([part for t in texts for part in (t, np.array([-1], np.int32))])
        begins = np.cumsum(lengths) - lengths
        depth, items = np.zeros(len(words) + 1, dtype=np.int64), defaultdict(set)
        for starts, size, lows, highs, owners in self.find(words):
            np.add.at(depth, starts, 1)
            np.add.at(depth, starts + size, -1)
            windows = np.unique(np.stack((np.searchsorted(begins, starts, side="right") - 1, lows, highs)), axis=1)
            for text, low, high in windows.T.tolist():
                items[text].update(owners[low:high].tolist())
        covered = np.concatenate(([False], np.cumsum(depth)[:-1] > 0, [False]))
        edges = np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)
        spans = defaultdict(list)
        for text, (start, end) in zip((np.searchsorted(begins, edges[:, 0], side="right") - 1).tolist(), edges.tolist()):
            spans[text].append((start - int(begins[text]), end - int(begins[text])))
        return [(int(n) - 1, spans[i], sorted(self.names[o] for o in items[i])) for i, n in enumerate(lengths)]


class _Growing(dict):
    """Numbers for words; a word not seen before gets the next one."""

    def __init__(self, numbers: dict[bytes, int]):
        self.numbers = numbers

    def get(self, word: bytes, default: int = -1) -> int:
        return self.numbers.setdefault(word, len(self.numbers))


def _unite(spans: list[dict]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    united: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if united and start <= united[-1][1]:
            united[-1][1] = max(united[-1][1], end)
        else:
            united.append([start, end])
    return [tuple(s) for s in united]


def _finder(df: DataFrame, windows: ItemWindows) -> Callable[[str], Column]:
    """A column function that searches binary texts for the windows, which are sent to every executor once."""
    shared = df.sparkSession.sparkContext.broadcast(windows)

    @F.arrow_udf("struct<n_words:long,spans:array<struct<start:long,end:long>>,items:array<string>>")
    def find(texts: pa.Array) -> pa.Array:
        found, waiting, size = [], [], 0
        for text in texts:
            waiting.append(number_terms(text.as_py() or b"", shared.value.numbers))
            size += len(waiting[-1])
            if size > BATCH_WORDS:
                found += shared.value.search(waiting)
                waiting, size = [], 0
        found += shared.value.search(waiting) if waiting else []
        rows = [{"n_words": n, "spans": [{"start": a, "end": b} for a, b in s], "items": i} for n, s, i in found]
        return pa.array(rows, _FOUND)

    return find


def find_test_items(
    docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Find every place where a document holds ``window`` consecutive words of a test item.

    Returns one row per document: its id, ``n_words``, ``spans`` (start and end of each run of covered words, counted
    from 0, end excluded) and ``items`` (ids of the items found, as text, sorted). An item of fewer words counts as one
    window. Null and empty texts have no words. Items without id or text are left out; rows of one item id count as
    one item. Document ids must be unique and not null; other columns are ignored.

    Items go to the tasks in blocks of bounded size, and documents stay where they are: each block takes one pass over
    them. Windows are told apart by 64-bit hashes.
    """
    if window < RUN_WORDS:
        raise ValueError(f"a window must have {RUN_WORDS} words at least")
    docs, parts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")), []
    for block in item_blocks(items, item_id_col, item_text_col):
        find = _finder(docs, ItemWindows([(r.id, bytes(r.text)) for r in block], window))
        parts.append(cut_lineage(docs.select("id", find("text").alias("found")).select("id", "found.*")))
    found = parts[0]
    if len(parts) > 1:

        @F.arrow_udf("array<struct<start:long,end:long>>")
        def unite(spans: pa.Array) -> pa.Array:
            return pa.array([[{"start": a, "end": b} for a, b in _unite(s.as_py())] for s in spans], _SPANS)

        for part in parts[1:]:
            found = found.union(part)
        found = found.groupBy("id").agg(
            F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.flatten(F.collect_list("items"))).alias("items"),
        ).withColumn("spans", unite("spans"))
    return found.select(F.col("id").alias(id_col), "n_words", "spans", "items")
