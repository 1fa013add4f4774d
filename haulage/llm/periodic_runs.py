"""Word sequences that repeat back to back within a document.

A run is a stretch of words with a smallest period, at least four periods and
six words long, that can't be extended. Every word of a run therefore occurs
in it four times or more. Words that are rarer within a text can't be in a
run and split it; within the parts other words become too rare, and so on
until nothing changes. Ordinary prose is gone by then.

What is left is scanned for lags. For each power of two up to the period, a
run holds an aligned window of twice that length, and the distance to the
window's next recurrence is the run's period. So only lags that occur are
compared, and the work grows almost linearly with the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The scan finds every run of at least so many periods; fewer than four would need longer windows.
LEAST_PERIODS = 4
LEAST_WORDS = 6
CHUNK_BYTES = 4 << 20

Run = tuple[int, int, int]  # start, length, period


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Numbers from 0 that are equal where all ``keys`` (not negative) are."""
    key = keys[0]
    for other in keys[1:]:
        key = np.unique(key, return_inverse=True)[1] * (int(other.max(initial=0)) + 1) + other
    return np.unique(key, return_inverse=True)[1]


def frequent_segments(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that can be in a run, and the segment of each.

    ``words`` are numbers of words, ``texts`` says which text each is from.
    """
    at, segment = np.arange(len(words)), texts
    done: list[np.ndarray] = []
    while len(at):
        _, same, counts = np.unique(segment * (int(words.max()) + 1) + words[at], return_inverse=True, return_counts=True)
        rare = counts[same] < LEAST_PERIODS
        split = np.zeros(int(segment.max()) + 1, bool)
        split[segment[rare]] = True
        done.append(at[~split[segment]])
        at, old = at[split[segment] & ~rare], segment[split[segment] & ~rare]
        if len(at):
            starts = np.append(True, (np.diff(at) > 1) | (np.diff(old) > 0))
            segment = np.cumsum(starts) - 1
            long = np.bincount(segment)[segment] >= LEAST_WORDS
            at, segment = at[long], segment[long]
    at = np.sort(np.concatenate(done)) if done else at
    return at, np.cumsum(np.append(True, (np.diff(at) > 1) | (np.diff(texts[at]) > 0)))[:len(at)]


def _matching(words: np.ndarray, a: int, b: int, limit: int) -> int:
    """How many words from ``a`` and from ``b`` on are the same, ``limit`` at most (negative: backwards)."""
    step, done = (1, 0) if limit > 0 else (-1, 0)
    size = 16
    while done < abs(limit):
        n = min(size, abs(limit) - done)
        i, j = a + step * done, b + step * done
        one, two = (words[i:i + n], words[j:j + n]) if step > 0 else (words[i - n + 1:i + 1][::-1], words[j - n + 1:j + 1][::-1])
        differ = np.flatnonzero(one != two)
        if len(differ):
            return done + int(differ[0])
        done, size = done + n, size * 4
    return done


def scan_lags(words: np.ndarray, segment: np.ndarray) -> list[Run]:
    """All runs within segments; ``segment`` ascends."""
    if not len(words):
        return []
    starts = np.flatnonzero(np.append(True, np.diff(segment) > 0))
    length = np.diff(np.append(starts, len(words)))
    first, end = np.repeat(starts, length), np.repeat(starts + length, length)
    place = np.arange(len(words))
    runs, half, window = [], 1, _ranks(segment, words)
    while (wide := place[place + 2 * half <= end]).size and length.max() >= LEAST_PERIODS * half:
        ranks = np.full(len(words), -1)
        ranks[wide] = _ranks(window[wide], window[wide + half])
        order = wide[np.argsort(ranks[wide], kind="stable")]
        lag = np.zeros(len(words), np.int64)
        again = ranks[order[1:]] == ranks[order[:-1]]
        lag[order[:-1][again]] = (order[1:] - order[:-1])[again]
        lag[(lag < half) | (lag >= 2 * half) | ((place - first) % half > 0)] = 0
        before = np.where(place - half >= first, lag[place - half], 0)
        for i in np.flatnonzero((lag > 0) & (lag != before)).tolist():
            period, lo, hi = int(lag[i]), int(first[i]), int(end[i])
            start = i - _matching(words, i - 1, i - 1 + period, lo - i) if i > lo else i
            stop = i + period + _matching(words, i, i + period, hi - i - period)
            if stop - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                runs.append((start, stop - start, period))
        window, half = ranks, 2 * half
    return sorted(set(runs), key=lambda r: (r[0], r[2]))


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text and the text without their repeated words."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
    filled = pc.not_equal(flat, "")
    flat, owner = flat.filter(filled), owner[filled.to_numpy(zero_copy_only=False)]
    words = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
    at, segment = frequent_segments(words, owner)
    found = np.array(scan_lags(words[at], segment), np.int64).reshape(-1, 3)
    start, length, period = at[found[:, 0]], found[:, 1], found[:, 2]
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, start + length, -1)
    kept = np.cumsum(repeats)[:-1] == 0
    lists = lambda owners, values: pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owners, np.arange(len(texts) + 1)).astype(np.int32)), values)
    runs = pa.StructArray.from_arrays(
        [pa.array(start - np.searchsorted(owner, owner[start])), pa.array(length), pa.array(period)], ["start", "length", "period"])
    return lists(owner[start], runs), pc.binary_join(lists(owner[kept], flat.filter(pa.array(kept))), " ")


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the runs of every text and drop all but the first period of each.

    Words are separated by ASCII white space. Returns a row per row of
    ``docs``: the id, ``runs`` (structs of ``start`` word from 0, ``length`` and
    ``period``, by start, then period) and ``collapsed``, the words that
    no run repeats, joined by one space. Null and empty texts have no runs
    and an empty ``collapsed``; ids may be null or repeat; an empty table
    gives an empty result.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy())
            first = 0
            while first < batch.num_rows:
                done = size[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(size, done + CHUNK_BYTES, "right")))
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([part["id"], *_collapse(part["text"])], ["id", "runs", "collapsed"])
                first = last

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    run = "struct<start: long, length: long, period: long>"
    return rows.mapInArrow(collapse, f"id {kind}, runs array<{run}>, collapsed string").withColumnRenamed("id", id_col)


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run and digests of all runs and of the collapsed text, for every document.

    Of runs with equal length the first counts, then the one with the shortest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    every = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    found = collapse_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.shorter")).alias("exponent_milli"),
        F.sha2(every, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
