"""Byte-pair encoding of texts with a trained vocabulary, and decoding.

A text is cut at special tokens and then into pieces (a word with the space before it, a
number, a run of signs, white space).  The bytes of a piece form a doubly linked list of
symbols; a priority queue holds the merge rank of every neighbouring pair.  The pair of the
lowest rank, leftmost first, is merged until none is left; entries whose pair has changed
meanwhile are skipped.  Decoding concatenates the vocabulary's strings.

The vocabulary is a ``tokenizers`` JSON file of a byte-level model.  Null and empty texts
have no tokens; decoding no tokens gives the empty text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from turfstat.llm.words import lists, portions

# Contractions, words, numbers, other signs (each with a space before it), white space.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Non-space runs (with a space before them) and white space, as PIECE separates them: no
# piece reaches over the border of such a run.
RUN = r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+"
# Runs whose tokens a worker remembers before it starts afresh, and the longest that it does.
REMEMBERED, LONGEST = 150_000, 32
# Widths of a token id and of a position within a piece in a queue entry.
ID_BITS, POSITION_BITS = 20, 31
AFTER, BEFORE = list(range(1, 100)), list(range(-1, 98))  # links of a fresh list
LAST_ID, LAST_POSITION = (1 << ID_BITS) - 1, (1 << POSITION_BITS) - 1


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for the characters from
    U+0100 on, in order.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge ranks and token strings of one vocabulary file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model, letters = spec["model"], byte_letters()
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.strings = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            self.strings[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        self.of_byte = [0] * 256
        for letter, b in letters.items():
            self.of_byte[b] = ids[letter]
        self.merges = {}
        for rank, merge in enumerate(model["merges"], 1):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[ids[a] << ID_BITS | ids[b]] = rank << ID_BITS + POSITION_BITS | ids[a + b]
        self.cut = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) \
            if self.special else None
        self.pieces = regex.compile(PIECE)
        self.runs = re.compile(RUN)
        self.known: dict[str, bytes] = {}

    def merged(self, piece: bytes) -> list[int]:
        """The tokens of one piece.

        A queue entry is one integer: merge rank, position of the pair, merged token.
        ``pairs`` holds the entry (less its position) of the pair that now starts at each
        position, so that an entry of a pair that is gone shows as such.
        """
        symbols = [self.of_byte[b] for b in piece]
        n, rank = len(symbols), self.merges.get
        pairs = [rank(a << ID_BITS | b, 0) for a, b in zip(symbols, symbols[1:])]
        queue = [pair + (i << ID_BITS) for i, pair in enumerate(pairs) if pair]
        if not queue:
            return symbols
        heapify(queue)
        pairs.append(0)
        after, before = (AFTER[:n], BEFORE[:n]) if n < len(AFTER) else (list(range(1, n + 1)), list(range(-1, n - 1)))
        while queue:
            entry = heappop(queue)
            i = entry >> ID_BITS & LAST_POSITION
            if pairs[i] != entry - (i << ID_BITS):
                continue
            token, j = entry & LAST_ID, after[i]
            symbols[i], symbols[j] = token, -1
            pairs[i] = pairs[j] = 0
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                pairs[i] = pair = rank(token << ID_BITS | symbols[k], 0)
                if pair:
                    heappush(queue, pair + (i << ID_BITS))
            h = before[i]
            if h >= 0:
                pairs[h] = pair = rank(symbols[h] << ID_BITS | token, 0)
                if pair:
                    heappush(queue, pair + (h << ID_BITS))
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> list[int]:
        packed = bytearray()
        self.append_tokens(text, packed)
        return np.frombuffer(packed, np.int32).tolist()

    def append_tokens(self, text: str, out: bytearray) -> None:
        """Append the tokens as 32-bit integers; they are remembered in this form too."""
        at = 0
        for m in self.cut.finditer(text) if self.cut else ():
            self._append_plain(text[at:m.start()], out)
            out += np.int32(self.special[m[0]]).tobytes()
            at = m.end()
        self._append_plain(text[at:] if at else text, out)

    def _append_plain(self, text: str, out: bytearray) -> None:
        known = self.known
        for run in self.runs.findall(text):
            tokens = known.get(run)
            if tokens is None:
                pieces = self.pieces.findall(run)
                tokens = b"".join(map(self._piece, pieces)) if len(pieces) > 1 else self._encoded(pieces[0])
                self._remember(run, tokens)
            out += tokens

    def _piece(self, piece: str) -> bytes:
        tokens = self.known.get(piece)
        if tokens is None:
            tokens = self._encoded(piece)
            self._remember(piece, tokens)
        return tokens

    def _encoded(self, piece: str) -> bytes:
        return array("i", self.merged(piece.encode())).tobytes()

    def _remember(self, run: str, tokens: bytes) -> None:
        if len(run) <= LONGEST:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[run] = tokens

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


def _codec(spark: SparkSession, vocabulary: str) -> tuple[Callable, Callable]:
    # A worker process keeps what it made of the file in the broadcast dict, from task to task.
    with open(vocabulary, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast({"file": file.read()})

    def codec() -> Vocabulary:
        if "codec" not in shared.value:
            shared.value["codec"] = Vocabulary(shared.value.pop("file"))
        return shared.value["codec"]

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        append_tokens = codec().append_tokens
        for texts in portions(batches):
            tokens, lengths = bytearray(), []
            for text in texts:
                before = len(tokens)
                append_tokens(text.as_py() or "", tokens)
                lengths.append((len(tokens) - before) // 4)
            yield lists(np.frombuffer(tokens, np.int32), np.array(lengths, np.int64), pa.int32())

    @F.arrow_udf(StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_of = codec().decode
        for tokens in portions(batches):
            ids, ends = tokens.flatten().to_numpy(zero_copy_only=False), np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0))
            yield pa.array((text_of(part.tolist()) for part in np.split(ids, ends)[:len(tokens)]), pa.string())

    return encode, decode


def encode_texts(spark: SparkSession, text: str | Column, vocabulary: str) -> Column:
    """Token ids of a text column.  ``vocabulary``: path of the JSON file on the driver."""
    return _codec(spark, vocabulary)[0](text)


def decode_tokens(spark: SparkSession, tokens: str | Column, vocabulary: str) -> Column:
    """Texts of a column of token ids."""
    return _codec(spark, vocabulary)[1](tokens)


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokens_query(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of the ids and of the decoded text."""
    encode, decode = _codec(spark, vocabulary or default_vocabulary())
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    encoded = docs.select("doc_id", encode("text").alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(decode("ids"), 256).alias("decoded_sha256"))
