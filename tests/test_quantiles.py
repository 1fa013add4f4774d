import random

from haulage.operators.quantiles import exact_rank_value, lower_median_rank


def brute(groups):
    out = {}
    for g, vals in groups.items():
        vals = sorted(vals)
        out[g] = (len(vals), vals[(len(vals) + 1) // 2 - 1])
    return out


def test_lower_median_exact_with_skew_ties_and_nulls(spark):
    rnd = random.Random(3)
    rows = []
    # one hot group holding most rows, heavy ties, a NULL group, tiny groups
    rows += [("hot", float(rnd.randint(0, 50))) for _ in range(20000)]
    rows += [("spread", rnd.random() * 1000) for _ in range(5000)]
    rows += [(None, float(v)) for v in (5, 1, 3)]
    rows += [("one", 7.0), ("two", 2.0), ("two", -1.0), ("nulls", None), ("nulls", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    got = {r.g: (r.n, r.rank_value) for r in exact_rank_value(df, ["g"], "v", lower_median_rank, 0.5).collect()}
    assert got == brute(groups)


def test_small_accuracy_still_exact(spark):
    rnd = random.Random(5)
    rows = [("a", rnd.random()) for _ in range(3000)] + [("b", float(i % 7)) for i in range(999)]
    df = spark.createDataFrame(rows, "g string, v double")
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    got = {r.g: (r.n, r.rank_value) for r in exact_rank_value(df, ["g"], "v", accuracy=50).collect()}
    assert got == brute(groups)
