"""Tests for the graph algorithms on difficult topologies: long chains, hubs, directed cycles and isolated nodes."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from dinemart.network import communities, pagerank, queries
from dinemart.network.distance import find_nearest_sources
from dinemart.network.pagerank import DAMPING
from dinemart.sql_files import load_equivalent_sql
from tests.support import (
    an_id,
    assert_matches_sql,
    assert_rows,
    data_folder,
    connect_duckdb,
    make_df,
    count_shuffled_rows,
    write_snapshot,
)


@pytest.fixture(scope="module")
def tangle(tmp_path_factory) -> str:
    """Write a hub with 300 mutual friends in small clusters, a directed chain and cycle, a pair and isolated nodes."""
    rng = random.Random(0)
    ids = [an_id(number) for number in rng.sample(range(10**6), 360)]
    hub = ids[0]
    spokes = ids[1:301]
    chain = ids[301:325]
    cycle = ids[325:332]
    pair = ids[332:334]
    friends = defaultdict(
        list, {hub: list(spokes), pair[0]: [pair[1]], pair[1]: [pair[0], "unknown"]}
    )
    for index, spoke in enumerate(spokes):
        cluster = spokes[index // 10 * 10 :][:10]
        friends[spoke] += [hub, *rng.sample(cluster, 7)]
    for user, friend in [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (ids[334], cycle[0]),
    ]:
        friends[user].append(friend)
    elite = {chain[0], spokes[5], spokes[200]}
    users = [
        {
            "user_id": user,
            "friends": ", ".join(friends[user]),
            "elite": "2019" * (user in elite),
        }
        for user in ids
    ]
    return write_snapshot(tmp_path_factory.mktemp("tangle"), users=users)


def build_adjacency_list(sf_dir: str) -> dict[str, set[str]]:
    friends_by_user = dict(
        connect_duckdb(sf_dir)
        .sql("SELECT user_id, coalesce(friends, '') FROM users")
        .fetchall()
    )
    return {
        user: ({entry.strip(" ") for entry in friends.split(",")} - {user})
        & friends_by_user.keys()
        for user, friends in friends_by_user.items()
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.friend_components,
        queries.elite_distance,
        queries.friend_suggestions,
        queries.friend_triangles,
    ],
)
def test_exact_graph_queries_match_equivalent_sql(spark, tangle, query):
    assert_matches_sql(query(spark, tangle), load_equivalent_sql(query), tangle)


@pytest.mark.parametrize("snapshot", ["tangle", "sf0.01"])
def test_pagerank_scores_are_within_one_percent_of_exact_solution(
    spark, tangle, snapshot, monkeypatch
):
    monkeypatch.setattr(pagerank, "HUB_ARCS", 200)
    sf_dir = tangle if snapshot == "tangle" else data_folder(snapshot)
    graph = build_adjacency_list(sf_dir)
    node_index = {user: index for index, user in enumerate(graph)}
    transition = np.zeros((len(graph), len(graph)))
    for user, friends in graph.items():
        transition[
            [node_index[friend] for friend in friends or graph], node_index[user]
        ] = 1 / len(friends or graph)
    exact = np.linalg.solve(
        np.eye(len(graph)) - DAMPING * transition,
        np.full(len(graph), (1 - DAMPING) / len(graph)),
    )
    in_degree = Counter(friend for friends in graph.values() for friend in friends)

    ranked = queries.friend_influence_rank(spark, sf_dir).collect()
    assert sorted((row.user_id, row.listed_by) for row in ranked) == sorted(
        (user, in_degree[user]) for user in graph
    )
    assert (
        max(abs(row.score / exact[node_index[row.user_id]] - 1) for row in ranked)
        <= 0.01
    )


@pytest.mark.parametrize("snapshot", ["tangle", "sf0.01"])
def test_communities_have_high_modularity_and_stay_within_components(
    spark, tangle, snapshot
):
    sf_dir = tangle if snapshot == "tangle" else data_folder(snapshot)
    graph = build_adjacency_list(sf_dir)
    edges = {
        frozenset((user, friend))
        for user, friends in graph.items()
        for friend in friends
    }
    degree = Counter(user for edge in edges for user in edge)
    component = dict(
        row[:2]
        for row in connect_duckdb(sf_dir)
        .sql(load_equivalent_sql(queries.friend_components))
        .fetchall()
    )

    assignments = queries.friend_communities(spark, sf_dir).collect()
    assert sorted((row.user_id, row.links) for row in assignments) == sorted(
        (user, degree[user]) for user in graph
    )
    members = defaultdict(set)
    for row in assignments:
        members[row.community].add(row.user_id)
    assert all(
        name == min(users) and len({component[user] for user in users}) == 1
        for name, users in members.items()
    )

    coverage = sum(
        edge <= users for users in members.values() if len(users) > 1 for edge in edges
    ) / len(edges)
    random_coverage = sum(
        (sum(degree[user] for user in users) / (2 * len(edges))) ** 2
        for users in members.values()
    )
    assert coverage - random_coverage >= 0.5


def test_detect_communities_converges_and_returns_best_modularity_seen(
    spark, monkeypatch
):
    rng = random.Random(1)
    edges = [
        (a, b)
        for a, b in combinations(range(60), 2)
        if rng.random() < (0.4 if a // 15 == b // 15 else 0.05)
    ]

    def compute_modularity(state) -> float:
        label = {row.node: row.label for row in state.collect()}
        volumes = Counter(label[node] for edge in edges for node in edge)
        coverage = sum(label[a] == label[b] for a, b in edges) / len(edges)
        return coverage - sum(
            (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
        )

    def record_and_move(neighbours, state, *args):
        scores.append(compute_modularity(state))
        return original_move(neighbours, state, *args)

    original_move, scores = communities._move, []
    monkeypatch.setattr(communities, "_move", record_and_move)
    result_df = communities.detect_communities(
        make_df(spark, "src long, dst long", edges)
    )
    assert (
        compute_modularity(result_df) == pytest.approx(max(scores))
        and scores[-1] <= scores[-2] + 1e-9
    )


def test_final_iteration_does_not_shuffle_converged_communities(spark, monkeypatch):
    clique_edges = [
        edge
        for start in range(0, 1000, 10)
        for edge in combinations(range(start, start + 10), 2)
    ]
    chain_edges = [(node, node + 1) for node in range(1000, 1012)]

    def record_and_move(*args):
        shuffled_row_counts.append(count_shuffled_rows(original_move(*args)))
        return original_move(*args)

    original_move = communities._move
    shuffled_row_counts = []
    tables_before = spark.catalog.listTables()
    monkeypatch.setattr(communities, "_move", record_and_move)
    result_df = communities.detect_communities(
        make_df(spark, "src long, dst long", clique_edges + chain_edges)
    )
    assert_rows(
        result_df.filter("node < 1000").groupBy("label").count().select("count"),
        [(10,)] * 100,
    )
    assert shuffled_row_counts[0] > len(clique_edges) and shuffled_row_counts[
        -1
    ] < 25 * len(chain_edges)
    assert spark.catalog.listTables() == tables_before


def test_skipping_converged_nodes_and_splitting_hubs_does_not_change_any_iteration(
    spark, monkeypatch
):
    rng = random.Random(2)
    edges = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if rng.random() < (0.5 if a // 10 == b // 10 else 0.005)
    ]
    edges += [(node, 150) for node in range(0, 150, 3)]
    original_move = communities._move

    def trace_assignments(slice_size: int, evaluate_all: bool) -> list:
        def record_and_move(neighbours, state, *args):
            history.append(set(state.select("node", "degree", "label").collect()))
            return original_move(
                neighbours,
                state.withColumn("lead", state.lead * 0) if evaluate_all else state,
                *args
            )

        history = []
        monkeypatch.setattr(communities, "_move", record_and_move)
        monkeypatch.setattr(communities, "SLICE_SIZE", slice_size)
        result_df = communities.detect_communities(
            make_df(spark, "src long, dst long", edges)
        )
        return [*history, sorted(result_df.collect())]

    assert trace_assignments(slice_size=8, evaluate_all=False) == trace_assignments(
        slice_size=1000, evaluate_all=True
    )


def test_find_nearest_sources_traverses_long_chain_attached_to_dense_core(spark):
    edges = [
        *combinations(range(-60, 1), 2),
        *((node, node + 1) for node in range(80)),
        (500, 501),
    ]
    result_df = find_nearest_sources(
        make_df(spark, "src long, dst long", edges),
        make_df(spark, "node long", [(-2,), (-1,)]),
    )
    expected_core = [
        (-2, 0, -2),
        (-1, 0, -1),
        *((node, 1, -2) for node in range(-60, -2)),
    ]
    assert_rows(result_df, expected_core + [(node, node + 1, -2) for node in range(81)])
