import random

import xxhash
from pyspark.sql import functions as F

from tests.llm.texts import ODD, changed, lowered, prose, words
from turfstat.llm import simhash


def plain_fingerprint(text):
    w = words(lowered(text))
    runs = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(fingerprints):
    """The least position linked with each position, over all pairs."""
    group = list(range(len(fingerprints)))
    for i, a in enumerate(fingerprints):
        for j, b in enumerate(fingerprints[:i]):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_those_of_all_pairs(spark):
    texts = [*ODD, *(prose(i, 20 + 9 * i) for i in range(40))]
    texts += [changed(texts[10 + i % 40], i, 150) for i in range(80)]
    texts += [changed(prose(7, 600), i, 300) for i in range(60)] + [texts[20].upper(), texts[20]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.fingerprint_groups(docs).collect()}
    expected = [plain_fingerprint(t) for t in texts]
    assert found == dict(enumerate(zip(expected, plain_groups(expected))))
    assert len(set(plain_groups(expected))) < len(texts) - 40


def test_pairs_of_small_and_large_blocks_link_what_all_pairs_do(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)}
    for base in list(values)[:30]:  # chains of small steps, and some steps that are too large
        for _ in range(4):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 2, 3])))
            values.add(base)
    dense = rng.getrandbits(64)  # far more fingerprints in one block than are compared pair by pair
    values |= {dense ^ sum(1 << b for b in rng.sample(range(40), rng.choice([1, 2, 3, 4, 5]))) for _ in range(300)}
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    linked = simhash.connected_components(pairs, "a", "b").collect()
    assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= 2 for r in pairs.collect())
    component = {r.node: r.component for r in linked}
    assert [component.get(v, v) for v in values] == [values[g] for g in plain_groups([v % (1 << 64) for v in values])]


def test_long_texts_are_read_in_stretches(monkeypatch):
    text = prose(1, 5000)
    whole = simhash.fingerprint(text.encode())
    monkeypatch.setattr(simhash, "STRETCH", 7)
    assert simhash.fingerprint(text.encode()) == whole
    assert whole % (1 << 64) == plain_fingerprint(text)
    assert simhash.fingerprint(b"") == simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"a  b") % (1 << 64) == plain_fingerprint("a b")


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (None, None), (7, "x")], "doc_id long, text string")
    found = simhash.fingerprint_groups(docs).orderBy(F.col("doc_id").asc_nulls_first(), F.col("component_id").asc_nulls_first())
    assert [(r.doc_id, r.component_id) for r in found.collect()] == [(None, None), (None, 3), (3, 3), (3, 3), (7, 7)]
    assert simhash.fingerprint_groups(docs.limit(0)).count() == 0
