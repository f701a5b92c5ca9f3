import pytest

import corpus_pipeline
from tests.llm.texts import ODD, prose


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Invented documents: good ones, poor ones full of signs, near copies, and one with a made-up password."""
    texts = [prose(i, 90) for i in range(200)]
    texts += [prose(i, 60).replace(" ", " ## ") for i in range(300, 360)] + [f"{texts[i]} again" for i in range(40)]
    texts += [f"{prose(800, 90)} password: hunter2x", *ODD]
    folder = str(tmp_path_factory.mktemp("corpus"))
    # Columns that are named like those the stages work with go through untouched.
    rows = [(i, t, "en", f"s{i % 3}", None if t is None else len(t), -1, "x", "y", "z") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, quality int, clean string, of string, set string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 0 if 200 <= i < 260 else 1) for i in range(0, 300, 2)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_takes_effect(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality"](spark, docs, base).checkpoint()
    ids = {r.doc_id for r in good.collect()}
    assert not ids & set(range(200, 260)) and len(ids & set(range(200))) > 190
    unique = stages["near_duplicates"](spark, good, base).checkpoint()
    assert not {r.doc_id for r in unique.collect()} & set(range(260, 290))
    clean = stages["secrets"](spark, unique, base).checkpoint()
    assert clean.count() == unique.count()
    hidden, = (r for r in clean.where("doc_id = 300").collect())
    assert hidden.text.endswith("[secret]") and hidden.n_chars == len(hidden.text)
    mix = stages["mixing"](spark, clean, base)
    assert [tuple(r) for r in mix.select("quality", "clean", "of", "set").distinct().collect()] == [(-1, "x", "y", "z")]
    assert good.columns == unique.columns == clean.columns == mix.columns == docs.columns


def test_run_encodes_what_is_left(spark, base):
    rows = corpus_pipeline.run(spark, base).collect()
    assert len(rows) > 100 and all(r.ids is not None for r in rows)
