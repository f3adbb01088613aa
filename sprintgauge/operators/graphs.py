"""Graph traversal to arbitrary depth using iterative joins.

The number of iterations grows logarithmically with the longest path and is not capped. Each iteration
is staged to shared storage, so losing an executor costs at most one iteration. The first iteration scans
its input several times, so the input should be materialized too.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from sprintgauge.functions.lists import coalesce_array
from sprintgauge.operators.joins import join_on, union_all
from sprintgauge.sources.workspace import stage


def roll_up_forest(nodes: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Return each node's `root`, `depth` and `height`, with `sum_columns` summed over it and its descendants.

    `nodes` has one row per `node`, with its `parent` (another node, or null) and non-null `sum_columns`.
    Nodes in or below a cycle have no root and are excluded.

    Uses pointer jumping: after k iterations, each active node points to its ancestor 2**k levels up, and every
    node has summed its descendants fewer than 2**k levels down. Propagating the sums upward doubles both
    distances, so the state stays at one row per node and ancestor-descendant pairs are never materialized.
    """
    has_parent = col("parent").isNotNull()
    is_active = col("climbing")
    state = nodes.select(
        "node",
        coalesce("parent", "node").alias("ancestor"),
        has_parent.cast("long").alias("depth"),
        has_parent.alias("climbing"),
        lit(0).cast("long").alias("height"),
        *sum_columns,
    )
    finished_dfs = []
    previous_count = None
    active_count = state.filter(is_active).count()
    # Depths are contiguous, so if no node reaches a root during an iteration, only cycles remain.
    while active_count not in (0, previous_count):
        updated = stage(_pointer_jump_step(state, sum_columns))
        finished_dfs.append(updated.filter("finished").drop("finished"))
        state = updated.filter(~col("finished")).drop("finished")
        previous_count = active_count
        active_count = state.filter(is_active).count()
    rooted = union_all([*finished_dfs, state.filter(~is_active)])
    return rooted.select(
        "node", col("ancestor").alias("root"), "depth", "height", *sum_columns
    )


def _pointer_jump_step(state: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Run one iteration. A node is `finished` once it has found its root and receives no more descendant sums."""
    active_nodes = state.filter("climbing")
    ancestors = state.select(
        col("node").alias("ancestor"),
        struct("ancestor", "depth", "climbing").alias("above"),
    )
    depth = (col("depth") + col("above.depth")).alias("depth")
    advanced = join_on(active_nodes, ancestors, ["ancestor"]).select(
        "node", "above.ancestor", depth, "above.climbing", "height", *sum_columns
    )
    height = F.max(col("depth") + col("height")).alias("height")
    descendant_totals = active_nodes.groupBy(col("ancestor").alias("node")).agg(
        struct(height, *(F.sum(name).alias(name) for name in sum_columns)).alias(
            "below"
        )
    )
    return (
        advanced.unionByName(state.filter(~col("climbing")))
        .join(descendant_totals, "node", "left")
        .withColumns(
            {name: col(name) + zeroifnull(f"below.{name}") for name in sum_columns}
        )
        .withColumn("height", greatest("height", "below.height"))
        .withColumn("finished", ~col("climbing") & col("below").isNull())
        .drop("below")
    )


def find_cycle_representatives(nodes: DataFrame) -> DataFrame:
    """Return the smallest `node` in each cycle of `parent` pointers.

    Each iteration doubles the jump distance and keeps only nodes that are the target of a pointer. This prunes
    acyclic chains from both ends. A cycle has converged once all its members have the same minimum.
    """
    pointers = nodes.select(
        "node", col("parent").alias("ancestor"), col("node").alias("smallest")
    ).dropna()
    while True:
        ancestors = pointers.select(
            col("node").alias("ancestor"), struct("ancestor", "smallest").alias("above")
        )
        referenced = pointers.join(
            pointers.select(col("ancestor").alias("node")).distinct(), "node"
        )
        min_node = least("smallest", "above.smallest").alias("smallest")
        differs = (col("smallest") != col("above.smallest")).alias("differs")
        pointers = stage(
            join_on(referenced, ancestors, ["ancestor"]).select(
                "node", "above.ancestor", min_node, differs
            )
        )
        if pointers.filter("differs").isEmpty():
            return pointers.select(col("smallest").alias("node")).distinct()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest `distance` from each `origin` to every reachable `target`, given positive edge weights.

    A node on a cycle is reachable from itself. Each iteration appends the known paths to the frontier (paths
    with exactly the maximum hop count searched so far), which doubles the search depth.
    """

    def keep_shortest(paths: DataFrame) -> DataFrame:
        shortest = paths.groupBy("origin", "target").agg(
            F.min(struct("distance", "steps")).alias("best")
        )
        return stage(shortest.select("origin", "target", "best.*"))

    paths, max_hops = keep_shortest(edges.withColumn("steps", lit(1))), 1
    while not (frontier := paths.filter(col("steps") == max_hops)).isEmpty():
        prefixes = frontier.select(
            "origin", col("target").alias("via"), col("distance").alias("so_far")
        )
        extended = join_on(
            prefixes, paths.withColumnRenamed("origin", "via"), ["via"]
        ).select(
            "origin", "target", col("so_far") + col("distance"), col("steps") + max_hops
        )
        paths, max_hops = keep_shortest(paths.union(extended)), max_hops * 2
    return paths


def smallest_reachable_values(edges: DataFrame, limit: int) -> DataFrame:
    """For each `node`, the `smallest` few distinct values among all that it reaches, in order.

    A link leads from `node` to `target` and carries the target's `value`. Nodes take over their targets' lists
    until none changes. A target with a single link of its own is then skipped, so chains halve with each pass,
    and the links never grow in number. Only a run of nodes with several links each takes a pass per node.
    """

    def aggregate_by_node(df: DataFrame) -> DataFrame:
        smallest = F.slice(
            sort_array(array_distinct(flatten(collect_list("seen")))), 1, limit
        )
        changed = ~smallest.eqNullSafe(any_value("smallest"))
        targets = collect_set("target").alias("targets")
        return stage(
            df.groupBy("node").agg(
                changed.alias("changed"), smallest.alias("smallest"), targets
            )
        )

    state = aggregate_by_node(
        edges.withColumns({"seen": array("value"), "smallest": lit(None)})
    )
    while not state.filter("changed").isEmpty():
        target_state = state.select(
            col("node").alias("target"), struct("smallest", "targets").alias("ahead")
        )
        joined = join_on(
            state.withColumn("target", explode_outer("targets")),
            target_state,
            ["target"],
            "left",
        )
        next_target = when(size("ahead.targets") > 1, col("target")).otherwise(
            get("ahead.targets", 0)
        )
        candidates = concat("smallest", coalesce_array("ahead.smallest"))
        state = aggregate_by_node(
            joined.withColumns({"seen": candidates, "target": next_target})
        )
    return state.select("node", "smallest")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its connected component, as `group`.

    `edges` holds undirected edges between `node` and `other`. The smallest node gets no row of its own.
    Uses the alternating large-star and small-star contraction of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), which never increases the edge count.
    """
    endpoints = ("node", "other")
    edges = edges.filter(col("node") != col("other"))
    edges = stage(
        edges.select(
            greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("group"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    return join_on(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        join_on(edges, min_neighbours, ["high"])
        .select(new_high.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
