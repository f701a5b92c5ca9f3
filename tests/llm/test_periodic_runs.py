import random

import pyarrow as pa

from tests.llm.texts import ODD, prose, words
from turfstat.llm.periodic_runs import find_runs, periodic_runs
from turfstat.llm.words import slices


def plain_runs(w):
    """All runs, from every period in turn; a stretch counts with its smallest one."""
    found = {}
    for period in range(1, len(w) // 2 + 1):
        start = 0
        for i in range(len(w) - period + 1):
            if i == len(w) - period or w[i] != w[i + period]:
                length = i + period - start
                if length >= max(12, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(w, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(x for i, x in enumerate(w) if i not in gone)


def odd_texts(seed):
    rng = random.Random(seed)
    for _ in range(250):
        letters, parts = rng.choice([1, 2, 2, 3, 5, 50]), []
        for _ in range(rng.randrange(1, 6)):
            block = [f"w{rng.randrange(letters)}" for _ in range(rng.randrange(1, 15))]
            parts += (block * rng.randrange(1, 7))[:rng.randrange(1, 60)]
        yield " ".join(parts)


def test_runs_equal_those_of_every_period(spark):
    texts = [*ODD, *odd_texts(1), *(" ".join(["line one of two"] * n) for n in range(6)), f"{prose(1, 70)} " * 3, prose(2, 900)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = docs.select("doc_id", periodic_runs("text").alias("r")).collect()
    assert len(found) == len(texts)
    for doc_id, r in found:
        w = words(texts[doc_id])
        expected = plain_runs(w)
        assert [tuple(x) for x in r.runs] == expected
        assert r.collapsed == collapsed(w, expected)
    assert docs.limit(0).select(periodic_runs("text")).count() == 0


def test_long_periodic_texts():
    """Long runs with many multiples of their period, and a phrase between ever new words."""
    texts = ["a " * 100_000, "a b c " * 30_000, " ".join(f"x{i} one two three four five six seven" for i in range(20_000))]
    (_, found), = slices(pa.array(texts), most=1 << 30)
    assert [x.tolist() for x in find_runs(found)] == [[0, 1], [0, 0], [100_000, 90_000], [1, 3]]
