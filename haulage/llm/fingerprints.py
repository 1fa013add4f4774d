"""SimHash fingerprints of documents and the search for near ones.

Every pair of neighbouring words votes on the 64 bits of the fingerprint
with its hash, once for each time it occurs. Documents that share most of
their word pairs differ in few bits.

To find fingerprints within a small Hamming distance, the bits are cut into
blocks. Two fingerprints that differ in at most ``radius`` bits agree on
all but ``radius`` blocks, so each choice of the other blocks gives a
table, keyed by just those bits, in which every such pair meets.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
_TWO_LANES = 0x1_0000_0001


def word_pairs(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words; the last word is alone.

    Words are separated by white space, letter case is ignored.
    """
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def simhash(docs: DataFrame, texts: dict[str, str], id_cols: list[str]) -> DataFrame:
    """Fingerprint text columns: ``texts`` maps result columns to text columns.

    Returns one row per distinct ``id_cols`` with a long for every result
    column. Null texts, and texts without words, have fingerprint 0. Rows
    that repeat ``id_cols`` vote together.
    """
    names = list(texts)
    votes = F.array(*[F.struct(F.lit(i).alias("which"), F.coalesce(word_pairs(F.col(texts[n])), F.array().cast("array<long>")).alias("terms")) for i, n in enumerate(names)])
    each = docs.select(*id_cols, F.explode(votes).alias("v")).select(*id_cols, "v.which", F.explode_outer("v.terms").alias("term"))
    # Each sum counts the votes of two bits, in the halves of a long.
    sums = [F.sum(F.shiftrightunsigned("term", i).bitwiseAND(F.lit(_TWO_LANES))).alias(f"s{i}") for i in range(BITS // 2)]
    counted = each.groupBy(*id_cols, "which").agg(F.count("term").alias("n"), *sums)
    bits = []
    for i in range(BITS // 2):
        low, high = F.col(f"s{i}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"s{i}", 32)
        bits += [F.when(ones * 2 > F.col("n"), F.lit(_signed(1 << at))).otherwise(F.lit(0).cast("long")) for ones, at in ((low, i), (high, i + 32))]
    while len(bits) > 1:
        bits = [a.bitwiseOR(b) for a, b in zip(bits[::2], bits[1::2], strict=True)]
    voted = counted.select(*id_cols, "which", bits[0].alias("bits"))
    return voted.groupBy(*id_cols).agg(*[F.max(F.when(F.col("which") == i, F.col("bits"))).alias(n) for i, n in enumerate(names)])


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - distance(a, b) / BITS


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """Count the documents within ``radius`` bits of each query fingerprint.

    Both tables have a column ``fingerprint``; nulls match nothing. Returns
    one row per distinct query fingerprint with ``n_near``, the number of
    rows in ``fingerprints`` near it (equal ones included). Equal
    fingerprints are counted first and searched once.
    """
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    masks = [_signed(sum(chosen)) for chosen in combinations(parts, blocks - radius)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        return df.withColumn("mask", F.explode(F.lit(masks))).withColumn("bits", F.col(name).bitwiseAND(F.col("mask")))

    known = fingerprints.where("fingerprint IS NOT NULL").groupBy("fingerprint").agg(F.count("*").alias("rows"))
    asked = queries.select(F.col("fingerprint").alias("query")).where("query IS NOT NULL").distinct()
    return (
        tables(asked, "query").join(tables(known, "fingerprint"), ["mask", "bits"])
        .where(distance(F.col("query"), F.col("fingerprint")) <= radius)
        .select("query", "fingerprint", "rows").distinct()
        .groupBy(F.col("query").alias("fingerprint")).agg(F.sum("rows").alias("n_near"))
    )
