from collections import Counter

import pytest

from tests.llm.texts import ODD, lowered, prose, words
from turfstat.llm.folds import fold
from turfstat.llm.quality_model import accepted, scorer, train
from turfstat.llm.quality_rules import judge


def plain_counts(text):
    w, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
    runs = list(zip(w, w[1:], w[2:]))
    times = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    return (len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_counts_and_boilerplate_lines(spark):
    texts = [*ODD, "a\n a\na\n\n a \r\na", "x y z | x y z #", "\n\nq\n", "q\n"]
    # 60 documents of one host share a long line; the last ten hold little else.
    line = "all rights reserved by the people who wrote this line " * 3
    rows = [(i, "h", t, 1) for i, t in enumerate(texts)]
    rows += [(100 + i, "site", f"{prose(i, 60 if i < 50 else 15)}\n{line.upper()}", 1) for i in range(60)]
    rows += [(200 + i, None, prose(900 + i, 80), 1) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, lines int")
    found = {r.doc_id: r for r in judge(docs).collect()}
    for doc_id, _, text, _ in rows:
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert all(found[i].n_removed == 30 for i in range(100, 160))
    assert not any(found[i].kept for i in range(150, 160)) and all(found[i].kept for i in range(200, 400))
    assert judge(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, prose(i, 80) if i % 3 else prose(i, 80).replace(" ", " $$ ") + "BUY " * (i % 7), i % 3 and 1) for i in range(600)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t, _ in rows], "doc_id long, text string, n_chars long")
    return docs, spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")


def test_held_out_documents_are_told_apart(spark, labelled):
    docs, labels = labelled
    score = scorer(spark, train(docs, labels.where(fold(5) != 0)))
    rows = docs.where(fold(5) == 0).join(labels, "doc_id").select("quality", score("text", "n_chars").alias("s")).collect()
    assert len(rows) > 80 and sum((r.s >= 0.3) == bool(r.quality) for r in rows) >= 0.95 * len(rows)


def test_odd_texts_and_missing_labels_have_scores(spark, labelled):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(ODD)], "doc_id long, text string, n_chars long")
    for labels in (labelled[1], labelled[1].limit(0)):
        score = scorer(spark, train(labelled[0], labels))
        assert all(0 <= r.s <= 1 for r in docs.select(score("text", "n_chars").alias("s")).collect())
    assert accepted(docs, labelled[1].limit(0)).count() == len(ODD)
    assert lowered("ÀB") == "Àb"
