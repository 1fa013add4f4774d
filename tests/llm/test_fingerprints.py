import random

from pyspark.sql import functions as F

from haulage.llm.fingerprints import distance, near_fingerprints, simhash


def test_votes_match_a_plain_count(spark, documents):
    rows = [(1, "One two three two THREE"), (2, "one\n two three two three "), (3, "x"), (4, None), (5, " "), (6, "ab cd " * 50_000)]
    got = {r.doc_id: r.f for r in simhash(documents(rows), {"f": "text"}, ["doc_id"]).collect()}
    assert got[1] == got[2] and got[4] == got[5] == 0
    pairs = [("one", "two"), ("two", "three"), ("three", "two"), ("two", "three"), ("three", None)]
    hashes = [r.h for r in spark.createDataFrame(pairs, "a string, b string").select(F.xxhash64("a", "b").alias("h")).collect()]
    votes = sum(1 << i for i in range(64) if 2 * sum((h >> i) & 1 for h in hashes) > len(hashes))
    assert got[1] % 2**64 == votes


def test_search_finds_all_within_the_radius(spark):
    rng = random.Random(4)
    known = [rng.getrandbits(64) for _ in range(40)]
    known += [k ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for k in known for _ in range(5)] + known[:3]
    rows = spark.createDataFrame([(k - 2**64 if k >> 63 else k,) for k in known] + [(None,)], "fingerprint long")
    got = {r.fingerprint % 2**64: r.n_near for r in near_fingerprints(rows, rows).collect()}
    assert got == {k: sum((k ^ o).bit_count() <= 3 for o in known) for k in known}
    assert near_fingerprints(rows.limit(0), rows).count() == 0


def test_distance_counts_bits(spark):
    assert spark.range(1).select(distance(F.lit(-1), F.lit(0)).alias("d")).first().d == 64
