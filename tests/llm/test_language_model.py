from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import ODD, lowered, prose, words
from turfstat.llm import language_model
from turfstat.llm.language_model import _distinct, _packed, _unpacked, log_probabilities


def tokens(text):
    return [*words(lowered(text)), None]


class PlainModel:
    """The same model from plain dictionaries."""

    def __init__(self, texts):
        self.counts, self.after = Counter(), Counter()
        for text in texts:
            opened = [None, *tokens(text)]
            for i in range(1, len(opened)):
                for a in range(max(0, i - 2), i + 1):
                    self.counts[tuple(opened[a:i + 1])] += 1
                    self.after[tuple(opened[a:i])] += 1
        self.words = {gram[0] for gram in self.counts if len(gram) == 1}
        self.total = self.after[()]

    def chance(self, word, context=()):
        if not context:
            return (self.counts[(word,)] + 0.1) / (self.total + 0.1 * (len(self.words) + 1))
        strength = language_model.STRENGTH
        return ((self.counts[(*context, word)] + strength * self.chance(word, context[1:])) / (self.after[context] + strength))

    def score(self, text):
        opened = [None, *tokens(text)]
        return sum(log10(self.chance(opened[i], tuple(opened[max(0, i - 2):i]))) for i in range(1, len(opened)))


def scored(spark, learn, new):
    rows = [(i, t, i < len(learn), i % 7) for i, t in enumerate([*learn, *new])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, key int")
    found = log_probabilities(docs, F.col("learn")).collect()
    assert len(found) == len(rows) and all(r.key == r.doc_id % 7 for r in found)
    by_id = {r.doc_id: r for r in found}
    return [by_id[i] for i in range(len(rows))]


@pytest.mark.parametrize("size", [1 << 23, 1 << 10])
def test_scores_match_a_plain_model(spark, monkeypatch, size):
    """With small blocks and parts most counts come from other blocks."""
    monkeypatch.setattr(language_model, "BLOCK_BYTES", size)
    monkeypatch.setattr(language_model, "PART_BYTES", size)
    phrase = "the quick brown fox jumps over the lazy dog"
    learn = [*ODD, *(f"{prose(i, 30)} {phrase}" for i in range(80))]
    new = [*ODD, prose(999, 50), f"{phrase} unseen {phrase}"]
    plain, found = PlainModel(learn), scored(spark, learn, new)
    for r, text in zip(found, [*learn, *new]):
        own = tokens(text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in plain.words for t in own), plain.total)
        assert r.base_score == pytest.approx(sum(log10(plain.chance(t)) for t in own))
        assert r.score == pytest.approx(plain.score(text))
    assert found[-1].score > found[-1].base_score + 5


def test_probabilities_after_any_context_add_up_to_one():
    plain = PlainModel([prose(i, 60, vocabulary=12) for i in range(40)])
    known = sorted(plain.words - {None})
    for context in ((None,), (None, known[0]), (known[1], known[2]), (known[3], known[3]), ("new", known[4])):
        assert sum(plain.chance(w, context) for w in [None, *known, "unseen"]) == pytest.approx(1)


def test_a_rare_phrase_counts_in_a_large_corpus(spark):
    """Two sentences among two million other tokens still make their own words likelier."""
    rare = "seldom said sentence"
    filler = " ".join(f"w{i % 1000}" for i in range(20000))
    found = scored(spark, [rare, rare, *[filler] * 100], [rare])
    assert found[-1].score > found[-1].base_score + 5


def test_empty_corpus(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert log_probabilities(none, F.lit(True)).count() == 0
    new = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert log_probabilities(new, F.lit(False)).first()[1:4] == (3, 0, 0)


def test_keys_are_sorted_a_range_at_a_time():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 500, np.uint64)[np.random.default_rng(2).integers(0, 500, 4000)] * np.uint64(2)
    parts = list(_distinct(keys))
    assert max(len(at) for at, _, _ in parts) < len(keys) / 4
    assert np.array_equal(np.concatenate([some for _, some, _ in parts]), np.unique(keys))
    assert all(np.array_equal(some[where], keys[at]) for at, some, where in parts)


def test_values_are_packed_by_their_leading_bytes():
    keys = np.sort(np.random.default_rng(3).integers(0, 1 << 63, 1 << 19, np.uint64) * np.uint64(2))
    counts = np.random.default_rng(4).integers(0, 3, 1 << 19)
    for values, most in ((np.diff(keys, prepend=np.uint64(0)), 5.9), (counts, 0.3), (keys[:0], 99)):
        packed = _packed(values)
        assert len(packed) <= max(most * len(values), 99)
        assert np.array_equal(_unpacked(pa.scalar(packed, pa.binary()), pa.scalar(len(values))), values.view(np.uint64))
