import os
import random

import pytest
from tokenizers import Tokenizer

from tests.llm.texts import ODD, prose
from turfstat.llm import byte_pairs

VOCABULARY = byte_pairs.default_vocabulary()


@pytest.fixture(scope="module")
def codec():
    with open(VOCABULARY, encoding="utf-8") as file:
        return byte_pairs.Vocabulary(file.read())


def test_tokens_equal_those_of_the_library(codec):
    rng, other = random.Random(3), Tokenizer.from_file(VOCABULARY)
    texts = [t or "" for t in ODD] + [prose(i, 60) for i in range(20)]
    texts += ["<|endoftext|>a <|endoftext|>", "  two  spaces \n\n end ", "don't I'LL 's", "x\x1c\x1d y\x85z", "a" * 3000]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0x3000), 0x1F600, 32])) for _ in range(40)) for _ in range(500)]
    for text in texts:
        ids = codec.encode(text)
        assert ids == other.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def test_columns_round_trip(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    tokens = docs.select("doc_id", "text", byte_pairs.encode_texts(spark, "text", VOCABULARY).alias("ids"))
    rows = tokens.select("*", byte_pairs.decode_tokens(spark, "ids", VOCABULARY).alias("back")).collect()
    assert all(r.back == (r.text or "") and r.ids is not None for r in rows) and len(rows) == len(ODD)
    assert os.path.isabs(VOCABULARY)
