"""Merkle manifest of a table: one digest for the whole table, and a proof for every row.

The rows of a source are its leaves, in order of their ids. Sixteen neighbours
at a time are hashed into a parent until one node, the source's subroot, is
left; the subroots form a tree in the same way. Every node is labelled with the
interval of leaf numbers that it covers, so a node lies below another if its
interval lies within the other's. Ancestors are attached from the root down by
joins on that containment, one level at a time and keyed by the run of leaves, so
that no join meets a hot source. What a parent's interval holds besides the
child's are the child's siblings, the part of the proof for that level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import ensure_checkpoint_dir

#: Children of a node, and characters of a digest.
BRANCH, HEX = 16, 64


def record_digest(*values: Column) -> Column:
    """Digest of a row's values; lengths keep neighbouring values apart, and null differs from every text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _leaves(rows: DataFrame, *order: str) -> DataFrame:
    """Number the rows of every tree in this order: adds the interval ``first`` to ``stop`` and the tree's ``size``.

    Rows are sorted in ranges, so a tree of any size is spread over many tasks.
    """
    at = F.monotonically_increasing_id()  # the task in the upper bits, the place within it in the lower 33
    placed = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).select("*", at.alias("at"))
    placed = placed.select("*", F.shiftright("at", 33).alias("task")).checkpoint()
    of_tree = Window.partitionBy("tree")
    earlier = of_tree.orderBy("task").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = placed.groupBy("tree", "task").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("begin"))
    runs = runs.select("tree", "task", (F.col("begin") - F.sum("n").over(earlier) + F.col("n")).alias("shift"), F.sum("n").over(of_tree).alias("size"))
    first = F.col("at") - F.col("shift")
    return placed.join(runs, ["tree", "task"]).withColumns({"first": first, "stop": first + 1}).drop("at", "task", "shift")


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """The next level above nodes that cover ``width`` leaves; a finished tree keeps its one node."""
    by_place = F.array_sort(F.collect_list(F.struct("first", "digest")))
    return (
        nodes.groupBy("tree", "size", F.expr(f"first div {width * BRANCH}").alias("run"))
        .agg(F.min("first").alias("first"), F.max("stop").alias("stop"), F.array_join(F.transform(by_place, lambda x: x.digest), "").alias("parts"))
        .select("tree", "size", "first", "stop", "parts", F.when(F.col("size") > width, F.sha2("parts", 256)).otherwise(F.col("parts")).alias("digest"))
    )


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees, leaves first."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, width = [leaves], 1
    while width < largest:
        levels.append(_parents(levels[-1], width).checkpoint())
        width *= BRANCH
    return levels


def _attached(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Leaves with the columns of their tree in ``roots`` and the siblings on the way there.

    ``roots`` has one row per tree: tree, siblings (of the way above it) and others.
    """
    known = levels[-1].join(roots, "tree")
    more = [c for c in roots.columns if c not in ("tree", "siblings")]
    for depth in range(len(levels) - 2, -1, -1):
        width = BRANCH**depth
        above = known.select("tree", F.expr(f"first div {width * BRANCH}").alias("run"), F.struct("first", "stop", "parts", "siblings").alias("parent"), *more)
        at = f"cast((first - parent.first) div {width} * {HEX} as int)"
        step = F.expr(f"array(struct(left(parent.parts, {at}) as before, substring(parent.parts, {at} + {HEX} + 1) as after))")
        known = (
            levels[depth]
            .withColumn("run", F.expr(f"first div {width * BRANCH}"))
            .join(above, ["tree", "run"])
            .where("first >= parent.first and stop <= parent.stop")
            .withColumn("siblings", F.when(F.col("size") > width, F.concat(step, "parent.siblings")).otherwise(F.col("parent.siblings")))
            .drop("run", "parent")
        )
    return known


def merkle_manifest(rows: DataFrame, source: str, key: str, digest: Column, carried: Column | None = None) -> DataFrame:
    """Build the manifest of ``rows``: returns source, key, leaf, subroot, root, siblings and carried.

    ``digest`` is the digest of a row, usually :func:`record_digest` of its
    columns. ``siblings`` lists, from the leaf to the root, the digests
    ``before`` and ``after`` the node on the way; :func:`folded_root` recomputes
    the root from it. ``carried`` is any column to take along. Null sources
    come first and are a source of their own, null keys come first in their
    source, rows with equal keys are ordered by digest, and repeated rows are
    leaves of their own. An empty table has an empty manifest.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    no_steps = F.array().cast("array<struct<before: string, after: string>>")
    named = F.col(source).cast("string")
    # Written before the rows are sorted, since a sort in ranges reads its input twice.
    own = rows.select(
        F.coalesce(F.concat(F.lit("="), named), F.lit("")).alias("tree"), named.alias("source"), F.col(key).alias("key"), digest.alias("digest"), (F.lit(None) if carried is None else carried).alias("carried")
    ).checkpoint()
    levels = _grown(_leaves(own, "key", "digest"))
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = _grown(_leaves(subroots, "name"))
    top = upper[-1].select("tree", no_steps.alias("siblings"), F.col("digest").alias("root"))
    roots = _attached(upper, top).select(F.col("name").alias("tree"), "siblings", F.col("digest").alias("subroot"), "root")
    return _attached(levels, roots).select("source", "key", F.col("digest").alias("leaf"), "subroot", "root", "siblings", "carried")


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings; a changed row leads to another root."""
    return F.aggregate(siblings, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def proof_digest(siblings: Column) -> Column:
    """One digest for a whole proof."""
    return F.sha2(F.array_join(F.transform(siblings, lambda step: F.concat(step.before, step.after)), ""), 256)
