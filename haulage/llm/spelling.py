"""Spelling variants in the vocabulary of a corpus.

Two words are near if they differ by one inserted, deleted or replaced
character. Such pairs are what the vocabulary's minimal acceptor, a
transducer that makes one edit, and the acceptor again accept when they are
composed. Every state numbers the words it accepts, so a path through the
composition ends with a pair of word numbers.

No task holds the whole vocabulary. Near words share their first or their
last half, and each such half is an initial state of the composition: the
words that have it in common are one partition, and only their other halves
are left to compare. Partitions that are still large are split again in the
same way, until at the latest the rest is so short that the alphabet bounds
their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH = 6
LEAST_COUNT = 5
#: How many times more frequent a word must be to be taken for what was meant.
FORM_RATIO = 5
PARTITION_WORDS = 20_000
#: Rests of two letters are few, whatever the vocabulary.
SHORTEST_REST = 2

State = tuple[bool, tuple[tuple[str, int], ...]]  # accepts the empty rest; letters with the states they lead to
Pairs = list[tuple[int, int]]


def minimal_acceptor(words: list[str]) -> list[State]:
    """States of the smallest automaton that accepts the sorted, distinct ``words``; the last is the initial one."""
    known: dict[State, int] = {}
    path: list[tuple[list[bool], list[tuple[str, int]]]] = [([False], [])]
    last = ""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            accepts, arcs = path.pop()
            state = known.setdefault((accepts[0], tuple(arcs)), len(known))
            path[-1][1].append((last[len(path) - 1], state))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        close(shared)
        path += [([False], []) for _ in word[shared:]]
        path[-1][0][0] = True
        last = word
    close(0)
    known[path[0][0][0], tuple(path[0][1])] = len(known)
    return list(known)


def one_edit_pairs(words: list[str]) -> Pairs:
    """Numbers of the ``words`` (sorted, distinct) that are one edit apart, each pair once."""
    states = minimal_acceptor(words)
    size = [0] * len(states)
    arcs: list[dict[str, tuple[int, int]]] = []  # letter: state, words before it
    for s, (accepts, out) in enumerate(states):
        size[s] = int(accepts)
        arcs.append({})
        for letter, target in out:
            arcs[s][letter] = target, size[s]
            size[s] += size[target]

    def same_rest(a: int, b: int, i: int, j: int, but: str = "") -> Iterator[tuple[int, int]]:
        """Words that both states accept; the first letter isn't ``but``."""
        waiting = [(a, b, i, j)]
        while waiting:
            a, b, i, j = waiting.pop()
            if a == b:
                yield from zip(range(i, i + size[a]), range(j, j + size[a]), strict=True)
                continue
            if states[a][0] and states[b][0]:
                yield i, j
            for letter, (target, before) in arcs[a].items():
                if letter in arcs[b] and letter != but:
                    waiting.append((target, arcs[b][letter][0], i + before, j + arcs[b][letter][1]))
            but = ""

    near: list[Pairs] = []
    for s in range(len(states)):
        found: Pairs = []
        out = list(arcs[s].items())
        for k, (letter, (target, before)) in enumerate(out):
            found += [(before + i, before + j) for i, j in near[target]]
            for _, (other, other_before) in out[k + 1:]:
                found += same_rest(target, other, before, other_before)
            # Of a row of equal letters, the last one counts as the inserted one.
            found += same_rest(target, s, before, 0, but=letter)
        near.append(found)
    return near[-1]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs, in both directions, of partitions that arrive one after the other with sorted rests."""

    def pairs(rows: pa.Table, starts: list[int]) -> list[pa.RecordBatch]:
        rests = rows["rest"].to_pylist()
        found = [(start + i, start + j) for start, stop in zip(starts, [*starts[1:], len(rests)], strict=True)
                 for i, j in one_edit_pairs(rests[start:stop])]
        at = np.array(found, np.int64).reshape(-1, 2)
        one, two = rows.take(pa.array(at.reshape(-1))), rows.take(pa.array(at[:, ::-1].reshape(-1)))
        return pa.Table.from_arrays([one["word"], two["word"], two["n"]], ["word", "near", "near_n"]).to_batches()

    held, starts = None, []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]).combine_chunks() if held else table
        part = held["part"].chunk(0).dictionary_encode().indices.to_numpy()
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])).tolist() if held.num_rows else []
        if len(starts) > 1:
            yield from pairs(held.slice(0, starts[-1]), starts[:-1])
            held, starts = held.slice(starts[-1]), [0]
    if starts:
        yield from pairs(held, starts)


def _by_halves(rows: DataFrame) -> DataFrame:
    """Each word once for every half of its rest that a near word can share.

    The shorter of two near words, or both, have ``size`` letters left; that
    length says where the halves meet.
    """
    length = F.length("rest")
    sized = rows.withColumn("size", F.explode(F.array(length, length - 1))).where("size > 0")
    head = F.floor(F.col("size") / 2).cast("int")
    first, last = F.substring("rest", F.lit(1), head), F.substring("rest", head + 1 + length - F.col("size"), length)
    halves = F.array(
        F.struct(F.lit("<").alias("side"), first.alias("half"), F.substring("rest", head + 1, length).alias("rest")),
        F.struct(F.lit(">").alias("side"), last.alias("half"),
                 F.substring("rest", F.lit(1), head + length - F.col("size")).alias("rest")))
    return sized.withColumn("h", F.explode(halves)).select(
        "word", "n", F.concat_ws(" ", "part", "size", "h.side", "h.half").alias("part"), "h.rest")


def near_words(words: DataFrame, partition_words: int = PARTITION_WORDS) -> DataFrame:
    """All pairs of near words: ``word``, ``near`` and ``near_n``, each pair in both directions.

    ``words`` has distinct, not empty ``word`` and its count ``n``.
    """
    rows = _by_halves(words.select("word", "n", F.lit("").alias("part"), F.col("word").alias("rest")))
    found = None
    while True:
        counts = rows.groupBy("part").agg(F.count("*").alias("words"), F.max(F.length("rest")).alias("longest")).where("words > 1")
        large = (F.col("words") > partition_words) & (F.col("longest") > SHORTEST_REST)
        counts = counts.select("part", large.alias("large")).checkpoint()
        parts = rows.join(counts, "part")
        ready = parts.where("NOT large").repartition("part").sortWithinPartitions("part", "rest")
        pairs = ready.mapInArrow(_near_words, "word string, near string, near_n long")
        found = pairs if found is None else found.unionByName(pairs)
        if counts.where("large").isEmpty():
            return found.repartition("word").dropDuplicates(["word", "near"])
        rows = _by_halves(parts.where("large").select("word", "n", "part", "rest")).checkpoint()


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """How often each word occurs: ``word`` and ``n``. A-Z count as a-z; null texts have no words."""
    lower = F.translate(F.col(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def follow_forms(forms: DataFrame) -> DataFrame:
    """Where the chain of forms from each word ends: ``word`` and ``root``.

    ``forms`` has ``word`` and ``form``; chains have no loops. Every step
    doubles the distance, so there are few.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = moved.checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Group the words of a corpus with the words they are likely misspellings of.

    Words are runs of Latin letters, at least six long, that occur at least
    five times. Returns one row per ``word``: its count ``n``, how many near
    words it has (``n_near``), its ``form`` with count ``form_n`` (the most
    frequent near word, of several the first in code-point order, if it is
    five times as frequent as the word) and ``root``, the last of the chain
    of forms that starts with the word. Only texts matter, so ids may be null
    or repeat; null and empty texts and empty tables have no words.
    """
    words = count_words(docs, text_col).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    meant = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(meant, F.col("best.word")).alias("form"), F.when(meant, -F.col("best.rank")).alias("form_n")).checkpoint()
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
