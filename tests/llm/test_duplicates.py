import hashlib

from pyspark.sql import functions as F

from tests.llm.texts import ODD, changed, lowered, prose, words
from turfstat.llm.near_duplicates import _confirmed, near_duplicate_groups, without_near_duplicates
from turfstat.llm.repeated_passages import without_repeated_passages


def shingles(text):
    w = words(lowered(text))
    return frozenset([tuple(w)] if 0 < len(w) < 5 else zip(w, w[1:], w[2:], w[3:], w[4:]))


def plain_groups(rows):
    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (doc_id, _) in zip(group, rows):
        least[g] = min(least.get(g, doc_id), doc_id)
    return {doc_id: (len(s), least[g]) for (doc_id, _), s, g in zip(rows, sets, group)}


def test_groups_equal_those_of_all_pairs(spark):
    passage = prose(77, 60)
    texts = [*ODD, *(prose(i, 30 + i) for i in range(60))]
    texts += [changed(texts[10 + i % 40], i, 12 + i) for i in range(60)]  # near copies, on both sides of the threshold
    texts += [changed(prose(5, 150), i, 40) for i in range(80)]  # one large group
    texts += [f"{passage} {prose(500 + i, 50)}" for i in range(60)]  # alike, but not enough
    texts += [texts[20].upper(), texts[20]] * 5
    rows = [((i * 7919) % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, set int, key int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert found == plain_groups(rows)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, g) in found.items() if i == g)


def test_repeated_rows_and_null_ids(spark):
    text = prose(1, 60)
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (5, text), (None, None)], "doc_id long, text string")
    found = near_duplicate_groups(docs).orderBy("doc_id", F.desc("n_shingles")).collect()
    assert [(r.doc_id, r.component_id, r.kept) for r in found] == [
        (None, 3, False), (None, None, True), (3, 3, True), (3, 3, True), (5, 3, False)]
    assert sorted(r.doc_id or 0 for r in without_near_duplicates(docs).collect()) == [0, 3]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_only_texts_in_question_are_read_into_sets_and_only_once(spark):
    docs = spark.createDataFrame([(i, prose(i, 20)) for i in range(9)], "doc_id long, text string")
    nodes = spark.createDataFrame([(i, i, 16) for i in range(9)], "set long, doc_id long, n_shingles long")
    pairs = spark.createDataFrame([(1, 2)], "a long, b long")
    plan = _confirmed(pairs, nodes, docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "LeftSemi" in plan[plan.index("ArrowEvalPython"):]


def plain_removal(rows):
    first, texts = {}, {i: words(t) for i, t in rows}
    for i in sorted(texts):
        for at in range(len(texts[i]) - 49):
            first.setdefault(tuple(texts[i][at:at + 50]), i)
    out = {}
    for i, w in texts.items():
        gone = {at + k for at in range(len(w) - 49) if first[tuple(w[at:at + 50])] < i for k in range(50)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_passages_of_earlier_documents_go(spark):
    a, b = prose(1, 120), prose(2, 49)
    texts = [*ODD, a, f"start {a} end", b, b, f"{b} {prose(3, 1)}", f"{b} {prose(3, 1)} more", " ".join(words(a)[30:95]),
             f"{prose(4, 70)} {' '.join(words(a)[:50])} {prose(5, 9)} {' '.join(words(a)[60:])}", f"{a} {a}", "word " * 80]
    rows = [(len(texts) - i if i % 2 else 100 + i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeated_passages(docs).collect()}
    assert found == plain_removal(rows)
    assert hashlib.sha256(b"").hexdigest()[:4] == "e3b0"
    same = spark.createDataFrame([(1, a), (1, a), (None, a), (2, a)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in without_repeated_passages(same).collect()) == [(0, 0), (1, 0), (1, 0), (2, 120)]
    assert without_repeated_passages(docs.limit(0)).count() == 0
