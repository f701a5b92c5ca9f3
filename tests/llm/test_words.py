import numpy as np
import pyarrow as pa

from tests.llm.texts import ODD, lowered, prose, words
from turfstat.llm.words import slices


def test_words_and_hashes_follow_the_text():
    texts = ODD + [prose(i, 40) for i in range(20)] + [prose(3, 40).upper()]
    hashes = {}
    for most in (1, 200, 1 << 20):
        seen = 0
        for at, part in slices(pa.array(texts), lower=True, most=most):
            assert at == seen
            for i in range(len(part)):
                expected = words(lowered(texts[at + i]))
                span = slice(part.first[i], part.first[i + 1])
                assert [bytes(part.data[a:b]).decode() for a, b in zip(part.start[span], part.end[span])] == expected
                for word, h in zip(expected, part.hashes[span]):
                    assert hashes.setdefault(word, h) == h
            seen += len(part)
        assert seen == len(texts)
    assert len(set(hashes.values())) == len(hashes)


def test_sequences_have_equal_hashes_wherever_they_stand():
    (_, part), = slices(pa.array(["x a b c y", "a b c", "a b d"]))
    first, text = part.windows(3)
    found = part.words.spans(first, first + 3)
    assert list(text) == [0, 0, 0, 1, 2]
    assert found[1] == found[3] and len(np.unique(found)) == 4


def test_sliced_and_empty_columns():
    column = pa.array(["a b", "c", "d e f"])[1:]
    assert [list(p.counts) for _, p in slices(column)] == [[1, 3]]
    assert list(slices(pa.array([], pa.string()))) == []
