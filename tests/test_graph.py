import random

import pyarrow as pa

from haulage.operators.graph import connected_components


def test_components_hold_when_edges_are_evaluated_differently_each_time(spark):
    def star(batches):
        for batch in batches:
            for group in batch["id"].to_pylist():
                nodes = list(range(group * 10, group * 10 + 10))
                random.SystemRandom().shuffle(nodes)
                yield pa.RecordBatch.from_pydict({"src": nodes[:-1], "dst": nodes[1:]})

    edges = spark.range(30).mapInArrow(star, "src long, dst long")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {n: n // 10 * 10 for n in range(300)}
