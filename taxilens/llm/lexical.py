"""Ranked lexical search: the best documents for each test item by weighted terms, exact, over all documents.

A document's impacts (how strongly each of its terms counts) fold into a short sketch that keeps the greatest impact of
each group of terms. One matrix product of sketches and term weights gives an upper bound of every document's score for
every item. Documents are then scored exactly in order of falling bounds until no bound reaches the best scores found.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from taxilens.llm.terms import item_blocks, number_terms, split_terms

#: Groups of terms in a sketch.
SKETCH_WIDTH = 1024
#: Documents whose sketches are held at once.
BLOCK_DOCS = 2048


def term_impacts(counts: np.ndarray, n_terms: int, n_docs: int, all_terms: int) -> np.ndarray:
    """How strongly a document's terms count: more for repeated ones, less in a document longer than others."""
    length = 10 + 90 * n_terms * n_docs // all_terms
    return 1_000_000_000 * counts // (1000 * counts + 8 * length)


class ItemSearch:
    """Some items' terms and, once the documents are counted, their weights."""

    def __init__(self, items: list[tuple[str, bytes]], k: int):
        self.k, self.width, self.block_docs, self.numbers = k, SKETCH_WIDTH, BLOCK_DOCS, {}
        terms: dict[str, set[int]] = {}
        for name, text in items:
            own = terms.setdefault(name, set())
            for piece in split_terms(text):
                own.update(self.numbers.setdefault(t, len(self.numbers)) for t in piece)
        self.names = list(terms)
        self.terms = [np.array(sorted(t), dtype=np.int64) for t in terms.values()]
        self.group = np.array([zlib.crc32(t) % self.width for t in self.numbers], dtype=np.int64)

    def weigh(self, n_docs: int, all_terms: int, docs_with: dict[int, int]) -> None:
        self.n_docs, self.all_terms = n_docs, all_terms
        held = [docs_with.get(i, 0) for i in range(len(self.numbers))]
        self.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in held], dtype=np.int64)
        self.by_group = np.zeros((self.width, len(self.terms)), dtype=np.float32)
        for i, terms in enumerate(self.terms):
            np.add.at(self.by_group[:, i], self.group[terms], self.weights[terms])
        # Products of positive 32-bit floats are off by less than their number times the unit of rounding.
        self.by_group *= 1 + self.width * 2.0**-22

    def rank(self, docs: Iterator[tuple[int, np.ndarray]]) -> dict[int, list[tuple[int, int]]]:
        """For each item its ``k`` best documents as (-score, id), of documents given as id and numbered terms."""
        best: dict[int, list[tuple[int, int]]] = {}
        ids, places, terms, impacts = [], [], [], []

        def score_block() -> None:
            if places:
                self._score(np.array(ids), *map(np.concatenate, (places, terms, impacts)), best)
            for part in (ids, places, terms, impacts):
                part.clear()

        for doc, words in docs:
            known, counts = np.unique(words[words >= 0], return_counts=True)
            if len(known):
                places.append(np.full(len(known), len(ids)))
                ids.append(doc)
                terms.append(known.astype(np.int64))
                impacts.append(term_impacts(counts, len(words), self.n_docs, self.all_terms))
            if len(ids) == self.block_docs:
                score_block()
        score_block()
        return best

    def _score(self, ids: np.ndarray, places: np.ndarray, terms: np.ndarray, impacts: np.ndarray, best: dict) -> None:
        sketches = np.zeros((len(ids), self.width), dtype=np.float32)
        np.maximum.at(sketches, (places, self.group[terms]), impacts.astype(np.float32))
        bounds = (sketches @ self.by_group).T
        # Entries are sorted by document and term, so a term's impact in a document is found by bisection.
        entries = places * len(self.numbers) + terms
        for item, own in enumerate(self.terms):
            found = best.get(item, [])
            least = -found[-1][0] if len(found) == self.k else 1
            order = np.flatnonzero(bounds[item] >= least)
            order = order[np.argsort(-bounds[item][order])]
            start, step = 0, self.k
            while start < len(order) and bounds[item][order[start]] >= least:
                some = order[start : start + step]
                wanted = some[:, None] * len(self.numbers) + own
                at = np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)
                scores = (np.where(entries[at] == wanted, impacts[at], 0) * self.weights[own]).sum(axis=1)
                keep = scores >= least
                found = sorted(found + list(zip((-scores[keep]).tolist(), ids[some[keep]].tolist())))[: self.k]
                least = -found[-1][0] if len(found) == self.k else 1
                start, step = start + step, step * 2
            if found:
                best[item] = found


def _numbered(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
            yield doc, number_terms(text.as_py() or b"", numbers)


def search_items(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents of highest score for each item: item id, ``rank`` (from 1), document id, ``score``.

    A document's score for an item sums, over the item's distinct terms, the term's weight (higher for terms in fewer
    documents) times its impact in the document. Only scores above 0 count; ties go to smaller document ids. Null and
    empty texts have no terms. Items without id or text, or without terms, get no rows; rows of one item id are one
    item. Document ids must be unique longs; other columns are ignored.

    Items go to the tasks in blocks of bounded size and documents stay where they are. Each task returns its best
    documents per item; these are merged.
    """
    spark, item_type = docs.sparkSession, items.schema[item_id_col].dataType
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    results = None
    for block in item_blocks(items, item_id_col, item_text_col):
        search = ItemSearch([(r.id, bytes(r.text)) for r in block], k)
        shared = spark.sparkContext.broadcast(search.numbers)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            # Documents with terms are counted as term -1, all terms as term -2.
            docs_with, n_docs, all_terms = np.zeros(len(shared.value), dtype=np.int64), 0, 0
            for _, words in _numbered(batches, shared.value):
                docs_with[np.unique(words[words >= 0])] += 1
                n_docs, all_terms = n_docs + (len(words) > 0), all_terms + len(words)
            held = np.flatnonzero(docs_with)
            terms, counts = np.append(held, [-1, -2]), np.append(docs_with[held], [n_docs, all_terms])
            yield pa.record_batch({"term": terms.astype(np.int64), "n": counts.astype(np.int64)})

        counted = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
        docs_with = {r.term: r.n for r in counted}
        search.weigh(docs_with.get(-1, 0), docs_with.get(-2, 0), docs_with)
        ready = spark.sparkContext.broadcast(search)

        def best(batches: Iterator[pa.RecordBatch], ready=ready) -> Iterator[pa.RecordBatch]:
            found = ready.value.rank(_numbered(batches, ready.value.numbers))
            rows = [(ready.value.names[i], doc, -less) for i, some in found.items() for less, doc in some]
            item, doc, score = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([pa.array(item, pa.string()), pa.array(doc, pa.int64()), pa.array(score, pa.int64())], ["item", "doc", "score"])

        part = docs.mapInArrow(best, "item string, doc long, score long")
        results = part if results is None else results.union(part)
    rank = F.row_number().over(W.partitionBy("item").orderBy(F.col("score").desc(), "doc"))
    return results.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        F.col("item").cast(item_type).alias(item_id_col), "rank", F.col("doc").alias(id_col), "score"
    )
