"""Compare the graph algorithms with brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict
from concurrent.futures import wait

import numpy as np
import pytest

from qavault.operators.graph.communities import communities
from qavault.operators.graph.components import connected_components
from qavault.operators.graph.pagerank import pagerank
from qavault.operators.graph.paths import chain_ends, nearest_goals
from qavault.plans.network import queries
from qavault.plans.network.posts import build_post_edges
from qavault.sources.tables import SiteTables
from tests.support.compare import assert_rows, duckdb_rows

TOLERANCES = (0.01, 0.0005)
TARGET_SPACINGS = (7, 90)


def create_edges_df(spark, edges):
    return spark.createDataFrame(list(edges), "source bigint, target bigint")


def path(*nodes):
    return list(itertools.pairwise(nodes))


def build_edge_case_graph():
    """Build a long chain, a bidirectional chain, cycles of varying length, two stars and random edges."""
    rng = random.Random(3)
    forward_edges = path(*range(3000, 3200))
    edges = (
        path(*range(1000, 2000))
        + forward_edges
        + [edge[::-1] for edge in forward_edges]
    )
    for size in (2, 3, 4, 5, 7):
        edges += path(-100 * size - 50, *range(-100 * size, -99 * size), -100 * size)
    edges += [(leaf, -500) for leaf in range(4000, 4300)]
    edges += [(5000, leaf) for leaf in range(5001, 5300)]
    edges += [tuple(rng.sample(range(300), 2)) for _ in range(520)]
    return sorted(set(edges))


def get_target_nodes(spacing):
    return [1999, 3000, 3198, -698, 5007, 5003, *range(0, 300, spacing)]


def build_community_graph():
    """Build six planted communities of 20 nodes, plus a supernode connected to every node."""
    rng = random.Random(5)
    edges = [(-1, node) for node in range(120)]
    for a, b in itertools.combinations(range(120), 2):
        if rng.random() < (0.6 if a // 20 == b // 20 else 0.01):
            edges.append((a, b))
    return edges


@pytest.fixture(scope="module")
def runs(spark, pool, sample_dir, odd_dir, empty_dir):
    """Submit each algorithm and return the futures, keyed by algorithm or (algorithm, setting)."""
    edges_df = create_edges_df(spark, build_edge_case_graph())
    community_edges_df = create_edges_df(spark, build_community_graph()).selectExpr(
        "*", "1L AS weight"
    )
    futures = {
        connected_components: pool.submit(connected_components, edges_df),
        chain_ends: pool.submit(
            chain_ends, create_edges_df(spark, dict(build_edge_case_graph()).items())
        ),
        communities: pool.submit(communities, community_edges_df),
    }
    for tolerance in TOLERANCES:
        futures[pagerank, tolerance] = pool.submit(
            pagerank, edges_df, tolerance=tolerance
        )
    for spacing in TARGET_SPACINGS:
        goals_df = spark.createDataFrame(get_target_nodes(spacing), "bigint")
        futures[nearest_goals, spacing] = pool.submit(nearest_goals, edges_df, goals_df)
    for query in (queries.post_link_rank, queries.user_communities):
        for data_dir in (sample_dir, odd_dir, empty_dir):
            futures[query, data_dir] = pool.submit(query, spark, data_dir)
    return futures


def compute_exact_pagerank(edges):
    nodes = sorted({node for edge in edges for node in edge})
    node_index = {node: i for i, node in enumerate(nodes)}
    n = len(nodes)
    adjacency = np.zeros((n, n))
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    ranks = np.linalg.solve(
        np.eye(n) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(n, 0.15)
    )
    return dict(zip(nodes, ranks))


def assert_pagerank_matches(result, edges, tolerance):
    rows = result.collect()
    in_degree = Counter(target for _, target in edges)
    ranks = {node: rank for node, _, rank in rows}
    assert ranks == pytest.approx(compute_exact_pagerank(edges), rel=tolerance)
    assert all(count == in_degree[node] for node, count, _ in rows)


def test_connected_components(runs):
    edges, components = build_edge_case_graph(), {}
    for source, target in edges:
        merged = components.get(source, {source}) | components.get(target, {target})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert_rows(runs[connected_components].result(), expected)


@pytest.mark.parametrize("tolerance", TOLERANCES)
def test_pagerank_is_within_tolerance(runs, tolerance):
    assert_pagerank_matches(
        runs[pagerank, tolerance].result(), build_edge_case_graph(), tolerance
    )


def test_post_link_rank(spark, runs, any_dir):
    site = SiteTables(spark, any_dir)
    edges = build_post_edges(site.post_links, site.posts).collect()
    assert_pagerank_matches(runs[queries.post_link_rank, any_dir].result(), edges, 0.01)


def test_chain_ends(runs):
    successor = dict(build_edge_case_graph())
    expected = []
    for source, target in successor.items():
        node, seen = source, set()
        while node in successor and node not in seen:
            seen.add(node)
            node = successor[node]
        expected.append(
            (source, target, *((None, None) if node in seen else (node, len(seen))))
        )
    assert_rows(runs[chain_ends].result(), expected)


@pytest.mark.parametrize("spacing", TARGET_SPACINGS)
def test_nearest_goals(runs, spacing):
    edges = build_edge_case_graph()
    goals = get_target_nodes(spacing)
    frontier, seen, expected = {goal: goal for goal in goals}, set(goals), []
    for hops in itertools.count(1):
        reached = defaultdict(list)
        for source, target in edges:
            if target in frontier and source not in seen:
                reached[source].append(frontier[target])
        if not reached:
            break
        frontier = {node: min(candidates) for node, candidates in reached.items()}
        seen.update(frontier)
        expected += [(node, hops, goal) for node, goal in frontier.items()]
    assert_rows(runs[nearest_goals, spacing].result(), expected)


def test_detects_planted_communities_despite_supernode(runs):
    members = defaultdict(set)
    for node, community in runs[communities].result().filter("node >= 0").collect():
        members[community].add(node)
    assert sorted(members.values(), key=min) == [
        set(range(n, n + 20)) for n in range(0, 120, 20)
    ]


INTERACTIONS_SQL = """
SELECT a, b FROM (
    SELECT r.owneruserid AS a, p.owneruserid AS b
    FROM qa_posts r JOIN qa_posts p ON p.id = nullif(r.parentid, 0) AND r.posttypeid = 2
    UNION ALL
    SELECT userid, owneruserid FROM qa_comments JOIN qa_posts p ON p.id = nullif(postid, 0))
WHERE a <> b AND 0 NOT IN (a, b)
  AND a IN (SELECT id FROM qa_users) AND b IN (SELECT id FROM qa_users)
"""


def test_user_communities_match_interaction_graph(runs, any_dir, sample_dir):
    users = {
        row.user_id: row
        for row in runs[queries.user_communities, any_dir].result().collect()
    }
    edges = [
        pair[::step]
        for pair in duckdb_rows(any_dir, INTERACTIONS_SQL)
        for step in (1, -1)
    ]
    degree = Counter(user for user, _ in edges)
    assert set(users) == set(degree)
    internal_degree = Counter(
        a for a, b in edges if users[a].community_id == users[b].community_id
    )
    for user, row in users.items():
        members = [
            other for other in users if users[other].community_id == row.community_id
        ]
        assert row[1:] == (
            min(members),
            len(members),
            degree[user],
            internal_degree[user] / degree[user],
        )
        assert internal_degree[user] > 0
    volumes = Counter(users[user].community_id for user, _ in edges)
    user_community_weights = Counter((a, users[b].community_id) for a, b in edges)
    for (user, community), weight in user_community_weights.items():
        current_id = users[user].community_id
        current_gain = internal_degree[user] - degree[user] * (
            volumes[current_id] - degree[user]
        ) / len(edges)
        assert (
            weight - degree[user] * volumes[community] / len(edges)
            <= current_gain + 1e-6
        )
    if any_dir == sample_dir:
        null_model_fraction = sum(
            (volume / len(edges)) ** 2 for volume in volumes.values()
        )
        assert internal_degree.total() / len(edges) - null_model_fraction > 0.4


def test_salted_joins_match_broadcast_joins(spark, runs, pool, configure):
    """Run each algorithm on a graph with two supernodes, using broadcast and then salted joins."""
    wait(runs.values())
    star_edges = [edge for leaf in range(2, 1500) for edge in ((leaf, 0), (1, -leaf))]
    edges_df = create_edges_df(spark, [*star_edges, (0, 1), (5000, 5001)])
    algorithms = (
        connected_components,
        pagerank,
        lambda df: chain_ends(df.filter("source != 1")),
        lambda df: nearest_goals(df, spark.range(-9, -7)),
        lambda df: communities(df.selectExpr("*", "1L AS weight")),
    )
    broadcast_results = list(pool.map(lambda run: run(edges_df).collect(), algorithms))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for salted_df, expected in zip(
        pool.map(lambda run: run(edges_df), algorithms), broadcast_results
    ):
        assert_rows(salted_df, expected)
