from pyspark.sql import functions as F

from haulage.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    LARGEST,
    drop_exact_duplicates,
    exact_duplicates,
    exact_duplicates_query,
)

ROWS = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, ""), (6, "A"), (7, "a" * 300_000), (8, "a" * 300_000), (None, "b"), (None, "c")]


def decisions(df):
    return {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in df.collect()}


WANTED = {(1, 3, 2, False), (3, 3, 2, True), (2, 2, 2, True), (None, 2, 2, False), (4, 5, 2, False), (5, 5, 2, True),
          (6, 6, 1, True), (7, 8, 2, False), (8, 8, 2, True), (None, None, 1, True)}


def test_matches_sql(same_as_sql):
    same_as_sql(exact_duplicates_query, EXACT_DUPLICATES_SQL)


def test_odd_texts_and_ids(documents):
    assert decisions(exact_duplicates(documents(ROWS), stays=LARGEST)) == WANTED
    assert exact_duplicates(documents([])).count() == 0


def test_hash_collisions_are_told_apart_by_their_bytes(documents):
    weak = lambda text: F.length(text) % 2
    assert decisions(exact_duplicates(documents(ROWS), stays=LARGEST, digest=weak)) == WANTED


def test_first_copy_stays(documents):
    docs = documents([(1, "a"), (1, "a"), (2, "a"), (3, "b"), (None, "a")])
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 1, 3]


def test_few_copies_are_dropped_without_shuffling_texts(spark, documents):
    docs = documents([(1, "a"), (2, "a"), (3, "b")])
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(drop_exact_duplicates(docs)._jdf.queryExecution(), "simple")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
