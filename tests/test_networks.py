"""Test user connected components and PageRank against pure-Python reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from fleetledger.reports.networks import blocking_user_rank, linked_user_groups
from tests.comparison import assert_same_rows
from tests.samples import Record, rejection_json, write_tables


@pytest.fixture(scope="module")
def edges():
    rng = random.Random(5)
    chain_edges = [(f"chain {i}", f"chain {i + 1}") for i in range(300)]
    hub_edges = [(f"fan {i}", "hub") for i in range(60)] + [
        ("hub", f"fan {i}") for i in range(100)
    ]
    random_edges = [
        (f"user {rng.randrange(120)}", f"user {rng.randrange(120)}") for _ in range(90)
    ]
    return (
        chain_edges
        + hub_edges
        + hub_edges[:9]
        + random_edges
        + [("🙂", "ｚ"), ("", "ana"), ("Ana", None), (None, "bo"), ("cy", "cy")]
    )


@pytest.fixture(scope="module")
def links(edges):
    return [
        (user, renter)
        for user, renter in edges
        if None not in (user, renter) and user != renter
    ]


def write_exception_archive(data_dir, edges, outcome):
    records = [
        Record(seq, "car", rejection_json(outcome, *edge))
        for seq, edge in enumerate(edges)
    ]
    duplicate = records[0]
    unrelated = Record(-1, "car", rejection_json("ALREADY_YOURS", "dee"))
    return write_tables(data_dir, exception_archive=[*records, duplicate, unrelated])


def test_connected_components_span_long_chains(spark, tmp_path, edges, links):
    neighbours, components = defaultdict(set), {}
    for user, renter in links:
        neighbours[user].add(renter)
        neighbours[renter].add(user)
        merged = components.get(user, {user}) | components.get(renter, {renter})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (user, min(component, key=str.encode), len(component), len(neighbours[user]))
        for user, component in components.items()
    ]
    assert_same_rows(
        linked_user_groups(
            spark, write_exception_archive(tmp_path, edges, "CANCEL_BY_OTHER")
        ),
        expected,
    )


@pytest.mark.usefixtures("small_slices")
def test_pagerank_matches_power_iteration(spark, tmp_path, edges, links):
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*links))
    users = {*out_degree, *in_degree}
    scores = dict.fromkeys(users, 1 / len(users))
    for _ in range(20):
        contributions = dict.fromkeys(
            users, sum(scores[user] for user in users - set(out_degree)) / len(users)
        )
        for user, renter in links:
            contributions[renter] += scores[user] / out_degree[user]
        scores = {
            user: 0.15 / len(users) + 0.85 * contributions[user] for user in users
        }
    expected = [
        (user, scores[user], in_degree[user], out_degree[user]) for user in users
    ]
    assert_same_rows(
        blocking_user_rank(
            spark, write_exception_archive(tmp_path, edges, "HELD_BY_OTHER")
        ),
        expected,
    )


@pytest.mark.parametrize("query", [linked_user_groups, blocking_user_rank])
def test_empty_graph_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
