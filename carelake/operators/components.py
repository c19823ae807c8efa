"""Connected components of records linked by edges or through shared keys.

Every node starts with its own id as label. In each round a node takes the
smallest label among itself and its neighbours; then every label is replaced by
its label's label. Labels therefore travel along a chain in jumps that double,
instead of one step a round. Rounds go on until no label changes. Each round's labels are
checkpointed into the shared work folder, which keeps the plan short and lets
a lost executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import ensure_checkpoint_dir


def components_of_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node named in ``edges`` with the smallest node it can reach.

    Returns (node, component). Repeated edges and loops are allowed; edges with
    a null end are ignored. No edges give an empty result.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    near = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))).unionByName(pairs.select("u", F.col("u").alias("v"))).unionByName(pairs.select(F.col("v").alias("u"), "v")).distinct().checkpoint()
    labels = near.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node").checkpoint()
    before = None
    while True:
        # Labels only ever get smaller, so an equal sum means that none has changed.
        total = labels.agg(F.sum(F.col("component").cast("decimal(38,0)")).alias("total")).first().total
        if total == before:
            return labels
        before = total
        lowered = near.join(labels.withColumnRenamed("node", "v"), "v").groupBy("u").agg(F.min("component").alias("label"))
        jump = lowered.select(F.col("u").alias("label"), F.col("label").alias("component"))
        labels = lowered.join(jump, "label").select(F.col("u").alias("node"), "component").checkpoint()


def connected_components(links: DataFrame, node: str, key: str) -> DataFrame:
    """Label every node that shares a key with another node.

    ``links`` holds (node, key) pairs. Every key links its nodes to the smallest
    of them, so a key held by very many nodes adds one edge for each. Returns
    (node, component) with component = the smallest node id reachable through
    shared keys; nodes that share no key are left out.
    """
    held = links.select(F.col(node).alias("_n"), F.col(key).alias("_key")).where("_n is not null and _key is not null")
    first = held.groupBy("_key").agg(F.min("_n").alias("_first"), F.max("_n").alias("_last")).where("_first < _last")
    edges = held.join(first, "_key").select("_n", "_first").where("_n <> _first")
    return components_of_edges(edges, "_n", "_first").withColumnRenamed("node", node)
