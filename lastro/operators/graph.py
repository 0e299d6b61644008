"""Connected components and parent hierarchies of any size and depth.

Both algorithms need a number of iterations logarithmic in the longest path. Each iteration is checkpointed,
and joins are salted to handle skew from high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, when, zeroifnull

from lastro.operators.combine import salted_join, union_all
from lastro.runtime import materialize


def find_connected_components(node_tokens: DataFrame) -> DataFrame:
    """Group nodes that are connected, directly or transitively, by shared tokens.

    Takes `node` and `token` columns; null tokens create no edges. Returns one row per node with `component` (the
    minimum node in its component) and `size`. Nodes are linked only to each token's minimum node, never pairwise.
    """
    node_tokens = materialize(node_tokens.select("node", "token").distinct())
    non_null_tokens = node_tokens.filter("token IS NOT NULL")
    min_nodes = non_null_tokens.groupBy("token").agg(F.min("node").alias("low"))
    edges = (
        salted_join(non_null_tokens, min_nodes, ["token"])
        .selectExpr("node AS high", "low")
        .filter("high != low")
    )
    stars = contract_to_stars(edges)
    sizes = stars.groupBy(col("low").alias("component")).agg(
        (count("*") + 1).alias("size")
    )
    members = (
        node_tokens.select("node")
        .distinct()
        .join(stars, col("node") == col("high"), "left")
    )
    assignments = members.select("node", coalesce("low", "node").alias("component"))
    return salted_join(assignments, sizes, ["component"], "left").fillna(1, "size")


def resolve_hierarchy(parents: DataFrame) -> DataFrame:
    """Resolve each node's root by following the nullable `parent` column.

    Takes one row per `node` and adds:

    * `status`: `ok`, `dangling` if the path ends at a parent missing from `node`, or `cycle` if it never ends;
    * `top` and `depth`: the root and the distance to it, both null for a cycle;
    * `members_below`: the number of descendants, i.e. other nodes whose path reaches this one.

    Uses pointer doubling: after iteration k each node points 2^k levels up, so the state stays at one row per node.
    """
    missing = (
        parents.select(col("parent").alias("node"))
        .dropna()
        .distinct()
        .join(parents, "node", "left_anti")
    )
    nodes = union_all(
        [
            parents.withColumn("known", lit(True)),
            missing.withColumn("known", lit(False)),
        ]
    )
    state = materialize(
        nodes.selectExpr(
            "*",
            "parent AS jump",
            "if(parent IS NULL, struct(node, known), NULL) AS end",
            "if(parent IS NULL, 0L, 1L) AS depth",
            "1L AS reached_by",
            "node AS least_ahead",
            "true AS improved",
        )
    )
    progress = _get_doubling_progress(state)
    previous_targets = None
    # Once the set of jump targets stops shrinking, it contains exactly the nodes that lie on cycles.
    while progress.targets and (
        progress.targets != previous_targets or progress.improved
    ):
        state = materialize(_pointer_doubling_step(state, progress.busiest))
        progress, previous_targets = _get_doubling_progress(state), progress.targets

    status = (
        when(col("jump").isNotNull(), "cycle")
        .when(col("end.known"), "ok")
        .otherwise("dangling")
    )
    return (
        state.filter("known")
        .join(_count_nodes_reaching_cycles(state), "node", "left")
        .select(
            *parents.columns,
            status.alias("status"),
            col("end.node").alias("top"),
            when(col("jump").isNull(), col("depth").cast("int")).alias("depth"),
            (coalesce("catchment", "reached_by") - 1).alias("members_below"),
        )
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract `high` -> `low` edges until each non-root node has one edge, to the minimum node of its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Neither step increases the edge count.
    """
    while True:
        edges = materialize(edges.distinct())
        endpoints = edges.selectExpr(
            "inline(array(struct(high AS node, 1 AS up), struct(low AS node, 0 AS up)))"
        )
        degrees = endpoints.groupBy("node").agg(
            F.sum("up").alias("up"), count("*").alias("degree")
        )
        num_unconverged, max_degree = degrees.selectExpr(
            "count_if(up > 0 AND degree > 1)", "max(degree)"
        ).first()
        if not num_unconverged:
            return edges
        edges = _small_star(_large_star(edges, max_degree), max_degree)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, max_degree: int) -> DataFrame:
    """Redirect each edge from its `low` node to that node's minimum lower neighbour, if it has one."""
    joined = salted_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("high", "low"),
        ["low"],
        "left",
        max_degree,
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, max_degree: int) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other lower neighbours to that minimum."""
    joined = salted_join(edges, _min_neighbours(edges), ["high"], "inner", max_degree)
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")


def _get_doubling_progress(state: DataFrame) -> Row:
    active = state.filter("jump IS NOT NULL")
    in_degrees = active.groupBy("jump").agg(
        count("*").alias("arrivals"), F.max("improved").alias("improved")
    )
    return in_degrees.selectExpr(
        "count(*) AS targets", "max(arrivals) AS busiest", "max(improved) AS improved"
    ).first()


def _pointer_doubling_step(state: DataFrame, max_in_degree: int) -> DataFrame:
    """Extend each node's path with its jump target's path, and propagate its descendant count to that target."""
    targets = state.selectExpr(
        "node AS jump", "struct(jump, end, depth, least_ahead) AS ahead"
    )
    incoming_counts = state.groupBy(col("jump").alias("node")).agg(
        F.sum("reached_by").alias("arriving")
    )
    advanced = salted_join(
        state.filter("jump IS NOT NULL"), targets, ["jump"], "inner", max_in_degree
    ).withColumns(
        {
            "jump": col("ahead.jump"),
            "end": col("ahead.end"),
            "depth": col("depth") + col("ahead.depth"),
            "least_ahead": least("least_ahead", "ahead.least_ahead"),
            "improved": col("ahead.least_ahead") < col("least_ahead"),
        }
    )
    updated = (
        advanced.drop("ahead")
        .unionByName(state.filter("jump IS NULL"))
        .join(incoming_counts, "node", "left")
    )
    return updated.withColumn(
        "reached_by", col("reached_by") + zeroifnull("arriving")
    ).drop("arriving")


def _count_nodes_reaching_cycles(state: DataFrame) -> DataFrame:
    """For each node on a cycle, count the nodes that reach that cycle. A cycle is identified by its minimum node."""
    in_degrees = (
        state.filter("jump IS NOT NULL").groupBy(col("jump").alias("node")).count()
    )
    cycle_nodes = in_degrees.join(state.select("node", "least_ahead"), "node")
    totals = cycle_nodes.groupBy("least_ahead").agg(F.sum("count").alias("catchment"))
    return salted_join(cycle_nodes, totals, ["least_ahead"]).select("node", "catchment")
