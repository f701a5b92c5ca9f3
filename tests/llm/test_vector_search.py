import numpy as np
import pytest
from pyspark.sql import functions as F

from turfstat.llm import vector_search
from turfstat.llm.vector_search import scaled, top_products


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_results_equal_all_products(spark, monkeypatch, spread):
    """Clustered vectors of equal and of very different lengths, some repeated, in several small blocks."""
    monkeypatch.setattr(vector_search, "VECTORS", 200)
    monkeypatch.setattr(vector_search, "QUERIES", 30)
    monkeypatch.setattr(vector_search, "SEEDS", 50)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 16)) * 0.2
    vectors = np.floor(40 * vectors * np.exp(spread * rng.normal(size=(900, 1)))).astype(int)
    vectors[::30] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<long>")
    best = top_products(table, F.col("vec_id") % 9 == 0, 7)
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in best.collect()}
    assert best.count() == len(found)
    expected = {}
    for q in range(0, 900, 9):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:7]
        expected |= {(q, rank): (i, scores[i]) for rank, i in enumerate(order, 1)}
    assert found == expected


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [0.5, None]), (3, [float("nan"), 1.0]), (4, None), (5, [-0.01, 0.0]), (5, [-0.01, 0.0]), (None, [1.0, 1.0]), (6, [3.0])]
    table = spark.createDataFrame(rows, "vec_id long, e array<float>").select("vec_id", scaled(F.col("e")).alias("v"))
    found = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in top_products(table, F.lit(True)).collect())
    assert [f for f in found if f[0] == 1] == [(1, 1, 6, 64 * 192), (1, 2, 5, -64), (1, 3, 5, -64)]
    assert [f for f in found if f[0] == 5][:2] == [(5, 1, 5, 1), (5, 1, 5, 1)]
    assert top_products(table.limit(0), F.lit(True)).count() == 0
