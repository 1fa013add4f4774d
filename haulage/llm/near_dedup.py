"""Near-duplicate documents by a signature-coordinate inverted join.

Every document's set of word shingles gets a MinHash signature. Documents
are posted under their (coordinate, value) pairs; two documents collide in
about as many coordinates as their sets are alike. Pairs that collide often
enough put documents into clusters, and inside a cluster links are confirmed
on the full shingle sets.

How the work stays bounded:

* documents with equal sets are one class from the start, so thousands of
  copies cost one signature;
* values that a single document has cannot collide. Of the others a
  document posts only the rarest: a pair with enough common values must
  share one of them (prefix), and the rest is compared only for pairs that
  met there (skip). How many are enough follows from the wanted likeness;
* tasks return spanning links, never all pairs of a group. Posting lists
  beyond ``LIST_ROWS`` join their documents to one cluster unseen, and
  clusters beyond ``BLOCK_ROWS`` are compared in blocks that are dealt anew
  a few times. What is still apart then is compared with its whole cluster,
  so no link is lost, no group meets in one task, and the work for a group
  of similar texts grows with its size, not with its square;
* groups are read in the order of their ids, so a task that runs again after
  a lost executor returns the same links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.rows import without
from haulage.llm.shingles import WordHasher, mix, shingle_hashes
from haulage.operators.graph import connected_components

COORDINATES = 32
#: Share of the pairs just at the wanted likeness that may collide too rarely to be compared.
MISSED = 1e-6
LIST_ROWS = 2000
BLOCK_ROWS = 500
#: Up to so many cluster members (some 50 MB) are sent to the texts; of more, the texts are shuffled.
MEMBERS_SENT = 1_000_000
#: How often large clusters are dealt into blocks.
DEALS = 3
_PAIRS_AT_ONCE = 1 << 18

_rng = np.random.Generator(np.random.PCG64(32))
_FLIP, _SCALE = _rng.integers(0, 1 << 64, (2, COORDINATES, 1), np.uint64) | np.uint64(1)


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    for _, hashes, offsets in WordHasher().chunks(texts):
        shingles, at = shingle_hashes(hashes, offsets, words)
        for i in range(len(at) - 1):
            yield np.unique(shingles[at[i]:at[i + 1]])


def _signature(shingles: np.ndarray) -> np.ndarray:
    low = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        np.minimum(low, ((shingles[i:i + 4096] ^ _FLIP) * _SCALE).min(axis=1), out=low)
    return low


def least_collisions(percent: int) -> int:
    """In how many coordinates sets that are ``percent`` alike collide, but for ``MISSED`` of them."""
    alike, fewer, n = percent / 100, 0.0, 0
    while (fewer := fewer + comb(COORDINATES, n) * alike**n * (1 - alike) ** (COORDINATES - n)) <= MISSED:
        n += 1
    return max(n, 1)


def _labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the first row it is connected with by pairs (a, b)."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(label, up := label[label]):
            label = up
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def _forest(ids: np.ndarray, label: np.ndarray) -> pa.RecordBatch:
    linked = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([pa.array(ids[label[linked]]), pa.array(ids[linked])], ["src", "dst"])


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups of rows that arrive sorted by ``keys``: a table and its group starts."""
    held: list[pa.RecordBatch] = []
    for batch in _then_none(batches):
        if batch is not None:
            held.append(batch)
            if sum(b.num_rows for b in held) < 2048:
                continue
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        change = np.zeros(table.num_rows, bool)
        change[0] = True
        for key in keys:
            values = table[key].to_numpy()
            change[1:] |= values[1:] != values[:-1]
        starts = np.flatnonzero(change)
        if batch is None:
            yield table, np.append(starts, table.num_rows)
        else:
            if len(starts) > 1:
                yield table.slice(0, starts[-1]), starts
            held = table.slice(starts[-1]).to_batches()


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _colliding(matches: int):
    """Spanning links of the pairs in each posting list with enough common coordinates."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _groups(batches, ["token"]):
            rows = table.num_rows
            lists = table["shared"].chunk(0)
            flat = lists.flatten()
            owner = np.repeat(np.arange(rows), np.diff(lists.offsets.to_numpy()))
            values = np.zeros((rows, COORDINATES), np.int64)
            values[owner, pc.struct_field(flat, "k").to_numpy()] = pc.struct_field(flat, "token").to_numpy()
            label = np.arange(rows)
            found: list[np.ndarray] = []
            for a, b in _pairs(starts):
                same = ((values[a] == values[b]) & (values[a] != 0)).sum(axis=1) >= matches
                found.append(np.stack([a[same], b[same]]))
            if found:
                label = _labels(rows, *np.concatenate(found, axis=1))
            yield _forest(table["doc"].to_numpy(), label)

    return link


def _pairs(starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows within the groups between ``starts``, some at a time."""
    ends = np.repeat(starts[1:], np.diff(starts))
    n = ends - np.arange(len(ends)) - 1  # partners that follow each row
    total = np.concatenate([[0], np.cumsum(n)])
    row = 0
    while row < len(n):
        stop = max(row + 1, int(np.searchsorted(total, total[row] + _PAIRS_AT_ONCE, "right")) - 1)
        a = np.repeat(np.arange(row, stop), n[row:stop])
        if len(a):
            yield a, np.arange(len(a)) - (total[a] - total[row]) + a + 1
        row = stop


def _alike(words: int, percent: int):
    """Spanning links of the pairs in each block whose full sets are alike enough."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _groups(batches, ["cluster", "left", "right"]):
            ids = table["doc"].to_numpy()
            for lo, hi in zip(starts[:-1], starts[1:], strict=True):
                part = table.slice(lo, hi - lo)
                sets = [s for chunk in part["text"].chunks for s in _sets(chunk, words)]
                yield _forest(ids[lo:hi], _linked(sets, percent))

    return link


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Connected sets: each shingle's posting list adds to the overlap counts."""
    sizes = np.array([len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingle, kind="stable")
    posted, first = owner[order], np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    at = np.concatenate([[0], np.cumsum(sizes)])
    a, b = [], []
    for i in range(len(sets)):
        own = shingle[at[i]:at[i + 1]]
        own = own[first[own + 1] - first[own] > 1]
        n = first[own + 1] - first[own]
        ends = np.cumsum(n)
        hits = posted[np.repeat(first[own] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)]
        both = np.bincount(hits, minlength=len(sets))
        near = np.flatnonzero(100 * both >= percent * (sizes[i] + sizes - both))
        near = near[near > i]
        a.append(np.full(len(near), i))
        b.append(near)
    return _labels(len(sets), np.concatenate(a), np.concatenate(b))


def _confirmed(clusters: DataFrame, links_within: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that connect all documents of each cluster (``doc``, ``cluster``) that belong together.

    ``links_within`` compares documents that have ``cluster``, ``left`` and
    ``right`` in common. Clusters beyond ``BLOCK_ROWS`` are dealt into blocks
    several times, each time otherwise, which connects groups of similar
    texts. Only documents that are apart from most of their cluster after
    that are compared with all of it.
    """
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    sized = clusters.join(sizes, "cluster").checkpoint()
    block = lambda by, blocks: F.pmod(F.xxhash64("doc", by), F.col(blocks)).cast("int")
    deals = F.explode(F.sequence(F.lit(0), F.when(F.col("blocks") == 1, 0).otherwise(DEALS - 1)))
    links = links_within(sized.select("doc", "cluster", "blocks", deals.alias("left")).select(
        "doc", "cluster", "left", block(F.col("left"), "blocks").alias("right"))).checkpoint()
    large = sized.where("blocks > 1")
    if large.isEmpty():
        return links
    parts = connected_components(links)
    large = large.join(parts, F.col("doc") == F.col("node"), "left").select("doc", "cluster", "blocks", F.coalesce("component", "doc").alias("part"))
    most = large.groupBy("cluster", "part").count().groupBy("cluster").agg(F.max(F.struct("count", "part"))["part"].alias("most"))
    apart = large.join(most, "cluster").where("part <> most").select("doc", "cluster", "blocks").checkpoint()
    rest = apart.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("apart_blocks"))
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    ones = apart.join(rest, "cluster").select("doc", "cluster", block(F.lit(-1), "apart_blocks").alias("left"), each("blocks").alias("right"))
    others = large.join(rest, "cluster").select("doc", "cluster", each("apart_blocks").alias("left"), block(F.lit(-2), "blocks").alias("right"))
    return links.union(links_within(ones.union(others).distinct()))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 85
) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union.

    Words are runs of characters other than ASCII white space, A-Z read as
    a-z. Returns one row per id: the id, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id reachable over links) and ``kept``
    (whether that is its own id).

    Null and empty texts have no shingles and link with nothing. Rows
    without an id are left out; of rows that repeat an id, the largest set
    counts. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text")).where("doc IS NOT NULL")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, one, two, tokens = [], [], [], []
            for s in _sets(batch["text"], words):
                size.append(len(s))
                one.append(s.sum(dtype=np.uint64))
                two.append(np.bitwise_xor.reduce(mix(s + np.uint64(len(s)))) if len(s) else np.uint64(0))
                tokens.append(_signature(s))
            as_long = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
            flat = np.array(tokens, np.uint64).reshape(-1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(np.array(size, np.int64)), as_long(one), as_long(two),
                 pa.ListArray.from_arrays(np.arange(len(size) + 1, dtype=np.int32) * COORDINATES, pa.array(flat))],
                ["doc", "n_shingles", "set_sum", "set_mix", "tokens"])

    sketches = docs.mapInArrow(
        sketch, "doc long, n_shingles long, set_sum long, set_mix long, tokens array<long>").checkpoint()
    key = ["n_shingles", "set_sum", "set_mix"]
    classes = sketches.where("n_shingles > 0").groupBy(key).agg(F.min("doc").alias("first"))
    heads = sketches.join(classes.select(F.col("first").alias("doc")), "doc", "left_semi")

    matches = least_collisions(percent)
    posted = heads.where("n_shingles > 0").select("doc", F.posexplode("tokens").alias("k", "token"))
    common = posted.groupBy("token").agg(F.count("*").alias("n"), F.min("doc").alias("first")).where("n > 1")
    shared = posted.join(common, "token").groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("n", "token", "k", "first"))).alias("shared"))
    prefix = shared.where(F.size("shared") >= matches).select(
        "doc", F.transform("shared", lambda x: F.struct(x["k"].alias("k"), x["token"].alias("token"))).alias("shared"),
        F.explode(F.slice("shared", 1, F.size("shared") - matches + 1)).alias("at"))
    lists = prefix.where(F.col("at.n") <= LIST_ROWS).select(F.col("at.token").alias("token"), "doc", "shared")
    collisions = lists.repartition("token").sortWithinPartitions("token", "doc").mapInArrow(_colliding(matches), "src long, dst long")
    unseen = prefix.where(F.col("at.n") > LIST_ROWS).select(F.col("at.first").alias("src"), F.col("doc").alias("dst"))
    clusters = connected_components(collisions.union(unseen)).checkpoint()

    def links_within(members: DataFrame) -> DataFrame:
        members = members.checkpoint()
        texts = docs.join(F.broadcast(members) if members.count() <= MEMBERS_SENT else members, "doc")
        blocks = texts.repartition("cluster", "left", "right").sortWithinPartitions("cluster", "left", "right", "doc")
        return blocks.mapInArrow(_alike(words, percent), "src long, dst long")

    groups = connected_components(_confirmed(clusters.withColumnsRenamed({"node": "doc", "component": "cluster"}), links_within))
    largest = F.max_by(F.struct(*key), F.struct(*key)).alias("s")
    per_doc = sketches.groupBy("doc").agg(largest).select("doc", "s.*")
    component = F.coalesce("component", "first", "doc")
    return (
        per_doc.join(classes, key, "left").join(groups, F.col("first") == F.col("node"), "left")
        .select(F.col("doc").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("doc")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    Documents without text or without an id stay; a repeated id stays once.
    """
    found = near_duplicates(docs, id_col, text_col, percent=percent)
    return without(docs, found.where("NOT kept").select(id_col), id_col)


def near_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
