import duckdb
import pytest


@pytest.fixture()
def documents(spark):
    """Build a small documents table, with columns that clash with result names."""

    def build(rows):
        return spark.createDataFrame(
            [(i, t, "x", "y") for i, t in rows], "doc_id long, text string, component_id string, kept string")

    return build


@pytest.fixture()
def same_as_sql(spark, sf001):
    """Check that a query returns the rows of its reference SQL, in any order."""
    tables = ["documents", "pages"]

    def check(query, sql):
        con = duckdb.connect()
        for t in tables:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
        wanted = con.execute(sql)
        names = [c[0] for c in wanted.description]
        got = query(spark, sf001).select(names).collect()
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, wanted.fetchall()))

    return check
