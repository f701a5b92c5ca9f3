import re
from itertools import permutations

from tests.llm.texts import ODD, prose, words
from turfstat.llm.filter_audit import order_audit

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def plain_audit(docs, labels):
    """Every document through every order, one after the other."""
    failed = []
    for doc_id, text, lang in docs:
        w, text = words(text), text or ""
        tests = [len(w) < 100, 100 * len(set(w)) < 80 * len(w), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), any(i < doc_id and (t or "") == text for i, t, _ in docs)]
        failed.append((lang or "", {f for f, t in zip("ABCDE", tests) if t}, labels.get(doc_id, (0, 0))))
    out = {}
    for part in {part for part, _, _ in failed}:
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order):
                n = dict.fromkeys(COUNTS, 0)
                for _, fails, (good, toxic) in (x for x in failed if x[0] == part):
                    earlier, here = bool(fails & set(order[:step])), letter in fails
                    n["kept"] += not earlier and not here
                    n["removed"] += here and not earlier
                    n["redundant"] += here and earlier
                    n["unique_fails"] += fails == {letter}
                    n["good_lost"] += here and not earlier and good == 1
                    n["toxic_lost"] += here and not earlier and toxic == 1
                out[part, "".join(order), step + 1] = n
    for (part, order, step), n in out.items():
        n["shapley"] = sum(m["removed"] for (p, o, s), m in out.items() if p == part and o[s - 1] == order[step - 1])
    return out


def test_audit_equals_documents_taken_one_by_one(spark):
    texts = [*ODD, None, *(prose(i, 90 + 7 * i, 2000) for i in range(12)), *(prose(i, 120, 40) for i in range(5))]
    texts += [f"{prose(3, 150, 5000)} {sign}" for sign in "#$%&*|"] + [prose(4, 130, 5000).upper(), texts[14], texts[14], "SHORT & loud"]
    docs = [(7 * i % 101, t, ["en", "de", None][i % 3]) for i, t in enumerate(texts)]
    labels = {i: (i % 2, i % 3 % 2) for i, _, _ in docs if i % 5}
    found = order_audit(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, n int"),
        spark.createDataFrame([(i, *x) for i, x in labels.items()] * 2, "doc_id long, quality int, toxic int")).collect()
    expected = plain_audit(docs, labels)
    assert len(found) == len(expected) == 3 * 600
    for r in found:
        assert {c: r[c] for c in [*COUNTS, "shapley"]} == expected[r.part, r.filter_order, r.step]


def test_odd_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([(None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (None, "a", "en"), (None, "b", "en"), (None, "b", "en")],
                                 "doc_id long, text string, lang string")
    last = {r.step: r for r in order_audit(docs, labels).where("filter_order = 'EABCD'").collect()}
    # Only the row without an id repeats the text of a row with one.
    assert (last[1].removed, last[1].kept, last[2].removed, last[2].redundant, last[5].kept) == (1, 4, 4, 1, 0)
    assert all(r.good_lost == r.toxic_lost == 0 for r in last.values())
    assert order_audit(docs.limit(0), labels).count() == 0
    assert order_audit(docs, labels.limit(0)).count() == 600
