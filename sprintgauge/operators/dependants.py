"""Aggregate each node's transitive dependants in a directed graph without materializing the transitive closure.

Double counting is only possible downstream of a fork (a node with multiple targets). The graph is therefore
split into segments: paths that carry contributions from forks without branching or merging, each with its
attached fork-free subtrees. Totals within a segment are a forest rollup. Path search runs only between
segments, and each upstream segment contributes its total once to every node on the downstream segment's path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    isnull,
    lit,
    size,
    when,
    zeroifnull,
)

from sprintgauge.functions.measures import total
from sprintgauge.operators.graphs import (
    find_cycle_representatives,
    roll_up_forest,
    shortest_paths,
)
from sprintgauge.operators.joins import join_on
from sprintgauge.operators.ordering import OrderedWindow
from sprintgauge.sources.workspace import stage


def sum_dependants(adjacency: DataFrame) -> DataFrame:
    """Return transitive dependant totals, maximum distance and cycle membership for each target `node`.

    `adjacency` should be materialized, with one row per `node` that has `targets`, including its `points`.
    """
    nodes = stage(_with_subtree_rollups(stage(_build_nodes(adjacency))))
    inflows = stage(_aggregate_subtree_inflows(nodes))
    fork_reachable = col("fed")
    depth = col("depth")
    target_nodes = nodes.filter(col("direct_issues") > 0).withColumn(
        "root", when(fork_reachable, col("root"))
    )
    joined = join_on(target_nodes, inflows, ["root"], "left")
    joined = join_on(
        joined, _max_depth_ahead_on_cycle(nodes, inflows), ["root", "depth"], "left"
    )

    in_cycle = col("lap").isNotNull()
    dependant_totals = {
        f"waiting_{name}": coalesce(f"cycle_{name}", name)
        - own_value
        + zeroifnull(f"inflow_{name}")
        for name, own_value in (("issues", 1), ("points", col("own_points")))
    }
    max_distance = greatest(
        "height", col("inflow_reach") - depth, col("ahead") + col("lap") - depth
    )
    metrics = {**dependant_totals, "max_distance": max_distance, "in_cycle": in_cycle}
    return joined.withColumns(metrics).select("node", "direct_issues", *metrics)


def _build_nodes(adjacency: DataFrame) -> DataFrame:
    """Build one row per node, with its only target as `parent` and the number of `forks` that point to it.

    One node in each cycle of single-target nodes is treated as a fork, so that the parent edges form a forest.
    """
    adjacency = adjacency.withColumn(
        "parent", when(size("targets") == 1, col("targets")[0])
    )
    representatives = find_cycle_representatives(adjacency).withColumn(
        "leads", lit(True)
    )
    adjacency = adjacency.join(representatives, "node", "left").withColumn(
        "parent", when(isnull("leads"), col("parent"))
    )
    in_edges = adjacency.select(
        explode("targets").alias("node"), isnull("parent").alias("by_fork")
    )
    return (
        adjacency.unionByName(in_edges, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(
                first(name, ignorenulls=True).alias(name)
                for name in ("targets", "parent")
            ),
            total("points").alias("own_points"),
            count_if("by_fork").alias("forks"),
            count("by_fork").alias("direct_issues"),
        )
    )


def _with_subtree_rollups(nodes: DataFrame) -> DataFrame:
    """Add the `roll_up_forest` columns, computed per segment. Each segment is identified by its `root`.

    `fed` marks nodes reachable from a fork, which lie on their segment's path. `hanging` is the height of a
    node's fork-free subtrees. A segment ends just below a node where multiple paths from forks merge.
    """
    fork_reachable = col("fed")
    trees = roll_up_forest(nodes, ["forks"]).select(
        "node", "height", (col("forks") > 0).alias("fed")
    )
    nodes = nodes.join(trees, "node")
    child_stats = nodes.groupBy(col("parent").alias("node")).agg(
        count_if(fork_reachable).alias("fed_children"),
        F.max(when(~fork_reachable, col("height") + 1)).alias("hanging"),
    )
    nodes = stage(nodes.drop("height").join(child_stats, "node", "left").fillna(0))
    merge_flags = nodes.select(
        col("node").alias("parent"),
        (col("forks") + col("fed_children") > 1).alias("merges"),
    )
    parent = when(~(fork_reachable & col("merges")), col("parent"))
    sum_columns = {"issues": lit(1).cast("long"), "points": col("own_points")}
    segmented = stage(
        join_on(nodes, merge_flags, ["parent"], "left").withColumns(
            {"parent": parent, **sum_columns}
        )
    )
    return nodes.join(roll_up_forest(segmented, list(sum_columns)), "node")


def _aggregate_subtree_inflows(nodes: DataFrame) -> DataFrame:
    """Aggregate upstream totals for each fork-reachable segment.

    A segment on a cycle also gets its own totals and the cycle length, `lap`. No path passes through a
    segment that is unreachable from a fork, so all such segments with the same targets share one origin.
    """
    segment_roots = nodes.filter((col("depth") == 0) & col("targets").isNotNull())
    origins = stage(
        segment_roots.groupBy(
            "targets", when(col("fed"), col("node")).alias("kept_apart")
        ).agg(
            F.min("node").alias("origin"),
            *(F.sum(name).alias(name) for name in ("issues", "points")),
            F.max("height").alias("height"),
        )
    )
    entry_points = nodes.select(
        "node", col("root").alias("target"), (col("depth") + 1).alias("distance")
    )
    paths = shortest_paths(
        join_on(
            origins.select("origin", explode("targets").alias("node")),
            entry_points,
            ["node"],
        )
    )
    is_external = col("origin") != col("target")
    return (
        join_on(paths, origins, ["origin"])
        .groupBy(col("target").alias("root"))
        .agg(
            *(
                F.sum(when(is_external, col(name))).alias(f"inflow_{name}")
                for name in ("issues", "points")
            ),
            *(
                F.sum(when(~is_external, col(name))).alias(f"cycle_{name}")
                for name in ("issues", "points")
            ),
            F.max(when(is_external, col("distance") + col("height"))).alias(
                "inflow_reach"
            ),
            F.min(when(~is_external, col("distance"))).alias("lap"),
        )
    )


def _max_depth_ahead_on_cycle(nodes: DataFrame, inflows: DataFrame) -> DataFrame:
    """Return the maximum depth of downstream nodes and their subtrees as `ahead`, by `root` and `depth`.

    Only cyclic segments are included, since their downstream nodes are also dependants via the cycle.
    """
    cycle_nodes = join_on(
        nodes.filter("fed"), inflows.dropna(subset="lap"), ["root"], "left_semi"
    )
    window = OrderedWindow(["root"], ["depth"])
    max_depths = window.running_max(
        window.split(cycle_nodes), ahead=col("depth") + col("hanging")
    )
    return max_depths.select("root", (col("depth") + 1).alias("depth"), "ahead")
