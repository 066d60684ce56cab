"""Exact top-k search by inner product: every query is scored against every row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Rows and queries that meet in one group at most (on average); they bound a task's memory.
BLOCK_ROWS = 32_768
BLOCK_QUERIES = 4_096

_SPARSE = "id long, terms array<int>, weights array<long>"


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, and the entries of all rows as row number, term and weight."""
    table = table.combine_chunks()
    terms, weights = (table[c].combine_chunks() for c in ("terms", "weights"))
    lengths = terms.value_lengths().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    return table["id"].to_numpy(), row, terms.flatten().to_numpy(), weights.flatten().to_numpy()


def score_block(queries: pa.Table, rows: pa.Table, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query its id, and the ids and scores of its k best rows (ties to smaller ids), itself left out."""
    ids, row, term, weight = _columns(rows)
    order = np.lexsort((row, term))
    row, term, weight = row[order], term[order], weight[order]
    names, starts = np.unique(term, return_index=True)
    # Postings: for each term the rows that hold it and their weights. One that all rows hold needs no row numbers.
    postings = {
        t: (slice(None) if end - start == len(ids) else row[start:end], weight[start:end])
        for t, start, end in zip(names.tolist(), starts, np.append(starts[1:], len(term)))
    }
    query_ids, of, terms, weights = _columns(queries)
    ends = np.searchsorted(of, np.arange(len(query_ids) + 1))
    for i, query in enumerate(query_ids.tolist()):
        scores = np.zeros(len(ids), dtype=np.int64)
        for t, w in zip(terms[ends[i] : ends[i + 1]].tolist(), weights[ends[i] : ends[i + 1]].tolist()):
            if t in postings:
                places, values = postings[t]
                scores[places] += w * values
        others = np.flatnonzero(ids != query)
        if len(others) > k:
            least = np.partition(scores[others], len(others) - k)[len(others) - k]
            others = others[scores[others] >= least]
        best = others[np.lexsort((ids[others], -scores[others]))[:k]]
        yield query, ids[best], scores[best]


def exact_top_k(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of highest inner product for each query: ``query_id``, ``rank`` (from 1), ``id``, ``score``.

    Both inputs have ``id`` (long, unique), ``terms`` (distinct ints) and ``weights`` (longs), a sparse vector each.
    A row is never a result of a query with its own id. Ties go to smaller ids; rows that share no term score 0 and
    still count. Scores are 64-bit integers and exact while they fit.

    Queries and rows are dealt to a grid of blocks of bounded size. In each cell a query adds up its terms' postings
    in a dense array of scores and selects its best rows; the cells' best are merged.
    """
    spark = rows.sparkSession
    n_queries, n_rows = queries.count(), rows.count()
    across = max(1, -(-n_queries // BLOCK_QUERIES))
    down = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // BLOCK_ROWS))
    columns = [c.split()[0] for c in _SPARSE.split(", ")]
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select(*columns, block(across).alias("x"), every(down).alias("y"))
    right = rows.select(*columns, every(across).alias("x"), block(down).alias("y"))

    def search(some: pa.Table, block_rows: pa.Table) -> pa.Table:
        found = list(score_block(some, block_rows, k)) if len(some) and len(block_rows) else []
        return pa.table(
            {
                "query_id": pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                "id": pa.array(np.concatenate([i for _, i, _ in found] or [np.empty(0)]).astype(np.int64)),
                "score": pa.array(np.concatenate([s for _, _, s in found] or [np.empty(0)]).astype(np.int64)),
            }
        )

    cells = left.groupBy("x", "y").cogroup(right.groupBy("x", "y")).applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return cells.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def sparse_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Vectors as sparse rows of ``floor(scale * component)``; those that are null or hold null or non-finite parts go."""
    finite = F.forall(
        F.col(vector_col), lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False))
    )
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    entries = F.filter(F.transform("whole", lambda w, i: F.struct(i.alias("term"), w.alias("weight"))), lambda e: e["weight"] != 0)
    return (
        vectors.filter(F.col(vector_col).isNotNull() & finite)
        .select(F.col(id_col).cast("long").alias("id"), whole.alias("whole"))
        .select("id", entries.alias("entries"))
        .select("id", F.col("entries.term").alias("terms"), F.col("entries.weight").alias("weights"))
    )
