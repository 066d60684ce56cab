import math
import os

import pytest

from taxilens.llm import queries, topk
from tests.llm.rows import stored_documents


def expected(vectors: dict, every: int, k: int) -> set:
    found = set()
    for q in (i for i in vectors if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:k]
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    return found


def whole(vector):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(1024 * x) for x in vector]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_vectors(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    vectors = {r["vec_id"]: w for r in stored_documents(path, "embeddings") if (w := whole(r["embedding"])) is not None}
    rows = queries.nearest_vectors(spark, path).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in rows} == expected(vectors, 100, 10)


def test_ties_odd_vectors_and_few_rows(spark):
    vectors = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0])]
    vectors += [(6, [float("-inf"), 0.0]), (7, []), (8, [0.0, 0.0]), (9, [-1.0, 5.0])]
    df = spark.createDataFrame([(*v, 1, 2) for v in vectors], "vec_id long, v array<float>, id int, terms int")
    sparse = topk.sparse_vectors(df, "vec_id", "v", 10)
    got = topk.exact_top_k(sparse, sparse, k=3).collect()
    kept = {0: [10, 0], 1: [10, 0], 2: [10, 0], 7: [], 8: [0, 0], 9: [-10, 50]}
    assert {tuple(r) for r in got} == expected(kept, 1, 3) and len(got) == 18
    assert topk.exact_top_k(sparse.limit(0), sparse).collect() == []
    assert topk.exact_top_k(sparse.filter("id = 0"), sparse.filter("id = 0")).collect() == []


def test_queries_dealt_to_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(topk, "BLOCK_ROWS", 5)
    vectors = {i: [(i * 37) % 11 - 5, (i * 17) % 7] for i in range(60)}
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in vectors.items()], "vec_id long, v array<double>")
    sparse = topk.sparse_vectors(df, "vec_id", "v", 1)
    assert {tuple(r) for r in topk.exact_top_k(sparse, sparse, k=4).collect()} == expected(vectors, 1, 4)
