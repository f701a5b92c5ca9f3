import pytest
from pyspark.sql import functions as F

from tests.llm.texts import words
from turfstat.llm.mixing import mix_plan, mixed, source_targets


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, cap, and share the excess again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(capped.values())
        target = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if target[s] > most * sizes[s]]
        if not over:
            return capped | target
        capped |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 500, "c": 20, None: 400}, {"": 0, "x": 10, "é": 3, "z": 900}, {"a": 0}])
def test_targets_share_by_weight_up_to_the_cap(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(table).collect()}
    assert found == pytest.approx(plain_targets(sizes))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 5}", "word " * (i * 37 % 90), i) for i in range(3000)]
    rows += [(9000, "long", "word " * 3000, 1), *((9001 + i, "long", "word " * 10, 1) for i in range(100))]
    rows += [(None, None, "a b", 1), (None, None, "a b", 1), (7, "hot", None, 2)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")


def test_sources_come_near_their_targets(docs):
    plan = mix_plan(docs).cache()
    assert plan.agg(F.sum("rows")).first()[0] == docs.count()
    assert plan.agg(F.max("copies"), F.min("copies")).first() == (3, 0)
    sources = plan.groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size") * F.col("rows")).alias("taken")).collect()
    assert len(sources) == 8
    for s in sources:
        assert s.taken == pytest.approx(s.target, abs=50 if s.source else 4)


def test_large_documents_among_many_short_ones_trade_with_each_other(spark):
    rows = [(i, "a", "word " * (4000 if i < 20 else 6)) for i in range(3020)] + [(9999, "b", "word " * 98000)]
    plan = mix_plan(spark.createDataFrame(rows, "doc_id long, source string, text string"), weights=(3, 7)).where("source = 'a'")
    target, taken, large = plan.agg(F.first("target"), F.sum(F.col("copies") * F.col("size")),
                                    F.sum(F.when(F.col("size") == 4000, F.col("copies")))).first()
    assert target == pytest.approx(0.6 * 98000)
    assert large == 12
    assert taken == pytest.approx(target, abs=3.001)


def test_reruns_agree_and_rows_repeat(docs):
    taken = sorted((r.doc_id or -1, len(words(r.text))) for r in mixed(docs).collect())
    assert taken == sorted((r.doc_id or -1, len(words(r.text))) for r in mixed(docs.repartition(3)).collect())
    assert mixed(docs).columns == docs.columns
    assert mixed(docs.limit(0)).count() == 0
