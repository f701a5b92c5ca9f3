"""Stretches of a text that repeat a short passage over and over, and their removal.

A run is a stretch of words in which every word equals the one a period later, long enough to
hold its smallest period twice, and not extendable by a neighbouring word.  Loops of generated
text and pasted tables look like this.

Two places of a text form a maximal pair if the same words follow them up to some length, with
different words before and after.  If that length is at least their distance, the two copies
touch or overlap: together they are a stretch with the distance as a period, and different
neighbours on both sides mean that it ends there.  So the maximal pairs within these bounds are
exactly the runs, some of them again with multiples of their period.  Pairs are found bottom-up
in the tree of common beginnings:

1. The suffixes of each text are sorted by their words (doubling the sorted length each time),
   and neighbours are compared for how many words they share.  Texts that have no six words
   twice cannot hold a run of twelve, and are left out.
2. Suffixes that share a beginning are a node; its places are kept in order and in lists by
   the word to their left.  Where nodes join, the places of the smaller ones look for partners
   in the others' lists within the allowed distance.  Places that near to each other have the
   same word on their left but for the first, so one list per direction holds all partners.

A null text has no words.  Work and memory grow with the longest text, not with the batch.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from turfstat.llm.words import Texts, lists, slices, within

LEAST = 12
# Copies in a run of LEAST words or more share at least this many words.
SHARED = LEAST // 2

RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())
FOUND = StructType().add("runs", ArrayType(RUN)).add("collapsed", StringType())


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Positions in the order of the words from there on.  No suffix may equal another up to its text's end."""
    n = len(words)
    rank, todo, step = np.zeros(n + 1, np.int64), np.arange(n), 0
    rank[n] = -1
    while len(todo):
        # Ranks are places in the final order; equal ones are told apart by the rank ``step`` words on.
        group = rank[todo]
        after = rank[np.minimum(todo + step, n)] if step else words[todo]
        order = np.lexsort((after, group))
        todo, group, after = todo[order], group[order], after[order]
        at = np.arange(len(todo))
        new_group = np.diff(group, prepend=-2) != 0
        new = new_group | (np.diff(after, prepend=-2) != 0)
        rank[todo] = group + np.maximum.accumulate(at * new) - np.maximum.accumulate(at * new_group)
        todo = todo[~(new & np.append(new[1:], True))]
        step = max(1, 2 * step)
    out = np.empty(n, np.int64)
    out[rank[:n]] = np.arange(n)
    return out


def shared_words(texts: Texts, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many words from a on equal those from b on, within the text that ends at ``ends``."""
    shared, most = np.zeros(len(a), np.int64), ends - np.maximum(a, b)
    for step in 1 << np.arange(int(most.max(initial=0)).bit_length())[::-1]:
        fits = np.flatnonzero(shared + step <= most)
        i, j = a[fits] + shared[fits], b[fits] + shared[fits]
        same = texts.words.spans(i, i + step) == texts.words.spans(j, j + step)
        shared[fits[same]] += step
    return shared


class Places:
    """Where the words of one node occur: in order, and by the word to the left."""

    def __init__(self, place: int, left: int):
        self.all, self.by_left = [place], {left: [place]}

    def add(self, others: list[Places]) -> list[int]:
        new = [place for other in others for place in other.all]
        if len(new) * 8 > len(self.all):
            self.all = sorted(self.all + new)
        else:
            for place in new:
                insort(self.all, place)
        for other in others:
            for left, places in other.by_left.items():
                mine = self.by_left.setdefault(left, [])
                if len(places) * 8 > len(mine):
                    self.by_left[left] = sorted(mine + places)
                else:
                    for place in places:
                        insort(mine, place)
        return new

    def partners(self, place: int, left: int, nearest: int, furthest: int, words: list[int]) -> Iterator[tuple[int, int]]:
        """Pairs of ``place`` with places so far away that have another word on their left."""
        after = bisect_right(self.all, place)
        before = bisect_left(self.all, place - furthest)
        for next_to, low, high in ((after, place + nearest, place + furthest), (before, place - furthest, place - nearest)):
            if next_to < len(self.all) and abs(self.all[next_to] - place) <= furthest:
                other = words[self.all[next_to] - 1]
                if other != left:
                    places = self.by_left[other]
                    for partner in places[bisect_left(places, low):bisect_right(places, high)]:
                        yield (place, partner) if place < partner else (partner, place)


def maximal_pairs(words: list[int], order: list[int], shared: list[int]) -> dict[tuple[int, int], int]:
    """Smallest period of each run, by its first word and the one after its last.

    ``words`` ends with a word that no text has; ``shared[i]`` is the number of words that the
    suffixes ``order[i]`` and ``order[i + 1]`` share, 0 if that is less than SHARED.
    """
    runs: dict[tuple[int, int], int] = {}

    def joined(length: int, nodes: list[Places]) -> Places:
        nodes.sort(key=lambda node: len(node.all))
        node = nodes.pop()
        for place in node.add(nodes):
            for a, b in node.partners(place, words[place - 1], max(1, LEAST - length), length, words):
                if words[a + length] != words[b + length]:
                    run = a, b + length
                    runs[run] = min(b - a, runs.get(run, b - a))
        return node

    open_nodes: list[tuple[int, list[Places]]] = []
    last = 0
    for place, following in zip(order, shared):
        if not (last or following):
            continue
        node = Places(place, words[place - 1])
        while open_nodes and open_nodes[-1][0] > following:
            length, nodes = open_nodes.pop()
            nodes.append(node)
            node = joined(length, nodes)
        if open_nodes and open_nodes[-1][0] == following:
            open_nodes[-1][1].append(node)
        elif following:
            open_nodes.append((following, [node]))
        last = following
    return runs


def find_runs(texts: Texts) -> tuple[np.ndarray, ...]:
    """(text, first word within the text, length, smallest period) of every run, in this order."""
    start, text = texts.windows(SHARED)
    windows = within(text, texts.words.spans(start, start + SHARED))
    order = np.argsort(windows)
    again = np.flatnonzero(np.diff(windows[order].view(np.int64)) == 0)
    chosen = np.zeros(len(texts), bool)
    chosen[text[order[again]]] = True
    owner = texts.owner()
    at = np.flatnonzero(chosen[owner])
    if not len(at):
        return (np.zeros(0, np.int64),) * 4
    # Words of different texts differ here, so nothing matches across the border of two texts.
    words = np.unique(within(owner[at], texts.hashes[at]), return_inverse=True)[1]
    order = suffix_order(words)
    a, b = order[:-1], order[1:]
    near = np.flatnonzero(words[a] == words[b])
    shared = np.zeros(len(order), np.int64)
    shared[near] = shared_words(texts, at[a[near]], at[b[near]], texts.first[owner[at[a[near]]] + 1])
    shared[shared < SHARED] = 0
    runs = maximal_pairs([*words.tolist(), -1], order.tolist(), shared.tolist())
    if not runs:
        return (np.zeros(0, np.int64),) * 4
    start, end, period = np.array([(s, e, p) for (s, e), p in runs.items()]).T
    text = owner[at[start]]
    order = np.lexsort((period, start))
    return tuple(x[order] for x in (text, at[start] - texts.first[text], end - start, period))


def without_repeats(words: list[bytes], start: list[int], length: list[int], period: list[int]) -> bytes:
    """The words joined by spaces; of every run only the first period stays."""
    if start:
        keep = np.ones(len(words), bool)
        for s, n, p in zip(start, length, period):
            keep[s + p:s + n] = False
        words = compress(words, keep)
    return b" ".join(words)


@F.arrow_udf(FOUND)
def periodic_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``runs`` (first word, length and smallest period, in this order) and the ``collapsed`` text of a text column."""
    run = pa.struct([(f.name, pa.int64()) for f in RUN])
    kind = pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())])
    for batch in batches:
        parts = [pa.array([], kind)]
        for _, texts in slices(batch):
            text, *columns = find_runs(texts)
            edges = np.searchsorted(text, np.arange(len(texts) + 1))
            data = texts.raw.tobytes()
            collapsed = [without_repeats(data[texts.offsets[i]:texts.offsets[i + 1]].split(),
                                         *(c[edges[i]:edges[i + 1]].tolist() for c in columns)).decode() for i in range(len(texts))]
            runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(run))
            parts.append(pa.StructArray.from_arrays([lists(runs, np.diff(edges), run), pa.array(collapsed, pa.string())], fields=list(kind)))
        yield pa.concat_arrays(parts)
