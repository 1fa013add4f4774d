"""Graph walks over partner links, as iterative DataFrame jobs.

Both operators keep their per-iteration state in a DataFrame whose lineage
is cut with ``checkpoint()`` (written to the cluster's checkpoint folder),
so a lost executor recomputes at most one iteration and plans stay small.
The loop runs on the driver but only ever brings back one count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cut(df: DataFrame) -> DataFrame:
    """Materialise and cut lineage in the shared checkpoint folder."""
    return df.checkpoint(eager=True)


def follow_links(nodes: DataFrame, self_stop: str = "self") -> DataFrame:
    """Walk from every node along its single outgoing link until it stops.

    ``nodes`` has columns ``id`` (unique) and ``next`` (the linked id or
    NULL). From each start the walk moves to ``next`` while it names
    another existing, not yet visited node. Returns ``start, end, hops,
    reason`` where ``end`` is the node the walk stopped at and ``reason`` is
    'none' (NULL link), ``self_stop`` (link to itself), 'missing' (link to
    no node) or 'cycle' (link back to a node of this walk).

    Every walk carries its own visited list, which is as long as the walk;
    only walks still moving take part in the next join.
    """
    ids = nodes.select(F.col("id").alias("_nid"))
    links = (
        nodes.join(ids, nodes["next"] == ids["_nid"], "left")
        .select(F.col("id").alias("cur"), "next", F.col("_nid").isNotNull().alias("next_exists"))
    )
    links = _cut(links)
    active = nodes.select(
        F.col("id").alias("start"), F.col("id").alias("cur"), F.lit(0).alias("hops"),
        F.array(F.col("id")).alias("path"),
    )
    finished: DataFrame | None = None
    while True:
        step_df = active.join(links, "cur")
        reason = (
            F.when(F.col("next").isNull(), F.lit("none"))
            .when(F.col("next") == F.col("cur"), F.lit(self_stop))
            .when(~F.col("next_exists"), F.lit("missing"))
            .when(F.array_contains("path", F.col("next")), F.lit("cycle"))
        )
        step_df = _cut(step_df.withColumn("reason", reason))
        done = step_df.where(F.col("reason").isNotNull()).select(
            "start", F.col("cur").alias("end"), "hops", "reason"
        )
        finished = done if finished is None else finished.unionByName(done)
        moving = step_df.where(F.col("reason").isNull())
        if moving.isEmpty():
            break
        active = moving.select(
            "start", F.col("next").alias("cur"), (F.col("hops") + 1).alias("hops"),
            F.concat("path", F.array(F.col("next"))).alias("path"),
        )
    return finished


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node id of
    its connected component.

    ``edges`` has columns ``src`` and ``dst``; both directions of an edge come
    from one evaluation, since a second one may span the same components by
    other edges. Each round takes, for every
    node, the least label among itself and its neighbours, then shortcuts
    labels (a node adopts its label's label), which halves long chains per
    round. Stops when no label changes. Returns ``node, component``.
    """
    both = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = _cut(edges.where(F.col("src") != F.col("dst")).select(F.inline(both)).distinct())
    labels = _cut(
        und.select(F.col("src").alias("node")).union(und.select("dst")).distinct()
        .withColumn("label", F.col("node"))
    )
    while True:
        neighbour = und.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("nlabel")), "dst") \
            .groupBy(F.col("src").alias("node")).agg(F.min("nlabel").alias("nmin"))
        merged = labels.join(neighbour, "node", "left").select(
            "node", "label", F.least("label", F.coalesce("nmin", "label")).alias("new")
        )
        jumped = merged.alias("m").join(
            labels.select(F.col("node").alias("lnode"), F.col("label").alias("ll")),
            F.col("m.new") == F.col("lnode"), "left",
        ).select("node", "label", F.least("new", F.coalesce("ll", "new")).alias("new"))
        jumped = _cut(jumped)
        changed = jumped.where(F.col("new") != F.col("label")).limit(1).count()
        labels = jumped.select("node", F.col("new").alias("label"))
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))
