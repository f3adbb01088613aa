"""Test the graph operators against reference traversals in pure Python."""

import random
from datetime import timedelta

from sprintgauge.operators import graphs
from sprintgauge.operators.graphs import connected_components, roll_up_forest
from sprintgauge.plans.links import blocker_impact, dependency_schedule_risk
from sprintgauge.sources.workspace import stage
from tests.builders import SPRINT_END, make_snapshot
from tests.compare import assert_matches_sql, collect_sorted_rows


def bfs_distances(start, adjacency):
    """Return breadth-first distances to reachable nodes, including `start` only if it is on a cycle."""
    distances, frontier, distance = {}, {start}, 0
    while frontier:
        distance += 1
        frontier = {
            neighbour for node in frontier for neighbour in adjacency.get(node, ())
        } - distances.keys()
        distances |= dict.fromkeys(frontier, distance)
    return distances


def test_forest_rollup_with_a_long_chain_a_hub_and_cycles(spark):
    rng = random.Random(1)
    parents = {
        0: None,
        200: None,
        300: 300,
        301: 300,
        310: 311,
        311: 312,
        312: 310,
        313: 312,
    }
    parents |= {node: node - 1 for node in range(1, 70)}
    parents |= {node: rng.choice([3, rng.randrange(node)]) for node in range(70, 200)}

    paths = {}
    for node in parents:
        path = [node]
        while parents[path[-1]] not in (None, *path):
            path.append(parents[path[-1]])
        if parents[path[-1]] is None:
            paths[node] = path
    expected = []
    for node, path in sorted(paths.items()):
        subtree_depths = {
            descendant: paths[descendant].index(node)
            for descendant in paths
            if node in paths[descendant]
        }
        expected.append(
            (
                node,
                path[-1],
                len(path) - 1,
                max(subtree_depths.values()),
                sum(subtree_depths),
            )
        )

    nodes_df = spark.createDataFrame(
        [(*edge, edge[0]) for edge in parents.items()],
        "node long, parent long, weight long",
    )
    assert collect_sorted_rows(roll_up_forest(nodes_df, ["weight"])) == expected


def test_connected_components_with_a_long_shuffled_chain(spark):
    rng = random.Random(2)
    chain = rng.sample(range(150), 150)
    edges = [*zip(chain, chain[1:], strict=False), (7, 7), (400, 400)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]

    adjacency = {}
    for src, dst in edges:
        adjacency.setdefault(src, set()).add(dst)
        adjacency.setdefault(dst, set()).add(src)
    component_ids = {node: min(bfs_distances(node, adjacency)) for node in adjacency}

    components_df = connected_components(
        spark.createDataFrame(edges * 2, "node long, other long")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, component_id)
        for node, component_id in component_ids.items()
        if node != component_id
    )


def make_dependency_graph():
    """Map each issue to its blockers, covering chains, diamonds, hubs, and cycles with and without forks."""
    rng = random.Random(3)
    dependencies = {0: set()} | {node: {node - 1} for node in range(1, 40)}
    dependencies |= {
        node: {rng.choice([5, rng.randrange(node)])} for node in range(40, 90)
    }
    dependencies |= {
        node: set(rng.sample(range(90, 150), rng.choice([0, 1, 1, 2, 3]))) - {node}
        for node in range(90, 150)
    }
    dependencies |= {
        150: {151},
        151: {152},
        152: {150},
        153: {151},
        154: {153},
        155: {39, 153},
        156: {39, 153},
        157: {155},
    }
    dependencies |= {200: set(), 230: {20, 95}} | {
        node: {node - 1} for node in [*range(201, 212), *range(231, 240)]
    }
    dependencies |= {
        node: {rng.randrange(200, node)}
        for node in [*range(212, 230), *range(240, 260)]
    }
    for cycle_start, external_blockers in (300, set()), (400, {3, 305}):
        dependencies |= {
            cycle_start + offset: {cycle_start + (offset + 1) % 12}
            for offset in range(12)
        }
        for node in range(cycle_start + 12, cycle_start + 50):
            dependencies[node] = {
                rng.choice([node - 1, rng.randrange(cycle_start, node)])
            }
        dependencies[cycle_start + 7] |= external_blockers
    return dependencies


def blocked(node, blockers, **fields):
    comment = " ".join(f"Blocked by A-{blocker}" for blocker in blockers)
    return make_snapshot(
        f"A-{node}", story_points=str(node), most_recent_comment=comment, **fields
    )


def test_blocker_impact_with_chains_diamonds_hubs_and_cycles(spark, tables):
    dependencies = make_dependency_graph()
    dependents = {
        blocker: {node for node in dependencies if blocker in dependencies[node]}
        for blocker in dependencies
    }

    expected = []
    for blocker, direct_dependents in dependents.items():
        distances = bfs_distances(blocker, dependents)
        in_cycle = distances.pop(blocker, None) is not None
        if direct_dependents:
            expected.append(
                (
                    f"A-{blocker}",
                    len(direct_dependents),
                    len(distances),
                    sum(distances),
                    max(distances.values()),
                    in_cycle,
                )
            )

    snapshots = [blocked(*entry) for entry in dependencies.items()]
    assert collect_sorted_rows(
        blocker_impact(spark, tables(issue_snapshots=snapshots))
    ) == sorted(expected)


def test_staged_row_count_is_bounded_by_issue_count_for_long_chain_with_fork(
    spark, tables, monkeypatch
):
    def stage_spy(df):
        staged_dfs.append(stage(df))
        return staged_dfs[-1]

    length, staged_dfs = 5000, []
    monkeypatch.setattr(graphs, "stage", stage_spy)
    chain = [blocked(node, [node - 1]) for node in range(2, length)]
    source = tables(
        issue_snapshots=[
            blocked(0, []),
            blocked(1, []),
            *chain,
            blocked(length, [length - 1, 0]),
        ]
    )
    actual = collect_sorted_rows(
        blocker_impact(spark, source), "blocker_key", "waiting_issues", "max_distance"
    )
    assert actual == sorted(
        [
            ("A-0", 1, 1),
            *((f"A-{node}", length - node, length - node) for node in range(1, length)),
        ]
    )
    assert max(df.count() for df in staged_dfs) <= length + 1


def test_dependency_schedule_risk_with_chains_forks_and_cycles(spark, tables):
    rng = random.Random(4)

    def random_schedule_fields():
        days = rng.randrange(150)
        backlog = rng.choice("N" * 60 + "Y")
        return {
            "sprint_name": f"S{days}",
            "sprint_end_date": SPRINT_END + timedelta(days),
            "backlog": backlog,
        }

    dependencies = make_dependency_graph()
    snapshots = [
        blocked(*entry, project=rng.choice(["A", None]), **random_schedule_fields())
        for entry in dependencies.items()
    ]
    source = tables(issue_snapshots=snapshots)
    expected = assert_matches_sql(
        dependency_schedule_risk(spark, source), "dependency_schedule_risk", source
    )
    assert {row[-1] for row in expected} == {
        "unscheduled",
        "blocker_unscheduled",
        "late",
        "fits",
    }
