import random

from haulage.llm.toxicity import drop_toxic, held_out, score, train


def test_finds_held_out_toxic_texts(spark, documents):
    """Made-up words; texts with 'blarg' or a word that starts with 'snuffel' count as toxic."""
    rng = random.Random(6)
    rows, toxic = [], set()
    for i in range(1500):
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(40)]
        if rng.random() < 0.2:
            words[rng.randrange(40)] = rng.choice(["Blarg!", "snuffel" + words[0]])
            toxic.add(i)
        rows.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i in toxic), "x") for i in range(0, 1500, 2)], "doc_id long, toxic int, text string")
    docs = documents([*rows, (5000, None), (5001, ""), (5001, ""), (None, "blarg"), (5002, "fine " * 100_000)])
    scored = score(docs, train(docs, labels)).join(docs.select("doc_id", held_out(docs.doc_id).alias("h")), "doc_id").collect()
    right = [(r.score >= 0.3) == (r.doc_id in toxic) for r in scored if r.h and r.doc_id % 2]
    assert len(right) > 100 and sum(right) >= 0.97 * len(right)
    assert all(0 <= r.score <= 1 for r in scored)
    left = drop_toxic(docs, labels)
    assert left.columns == docs.columns
    kept = [r.doc_id for r in left.collect()]
    assert {5000, 5001, 5002} <= set(kept) and kept.count(5001) == 2 and None not in kept


def test_no_labels_or_rows(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents([(1, "a"), (2, None)])
    assert score(docs, train(docs, none)).count() == 2
    assert score(docs.limit(0), train(docs.limit(0), none)).count() == 0
