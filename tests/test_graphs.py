"""Tests for the graph and overlap operators against brute-force reference results."""

import itertools
import random
import re
from collections import defaultdict
from fractions import Fraction
from statistics import mean

import pytest

from reeltrack.operators import centrality, graph, overlap, similarity
from reeltrack.sources.scratch import Scratch
from tests.building import make_df
from tests.comparing import assert_rows


def generate_casts(seed: int) -> dict[str, set[str]]:
    """Generate casts by title, including overlapping and identical casts, a high-degree person and one very large cast."""
    rng = random.Random(seed)
    people = [f"p{i}" for i in range(120)]
    casts = {"show": set(people[:100])}
    for i in range(40):
        cast = set(rng.sample(people, rng.randint(1, 9))) | (
            {"star"} if i % 3 else set()
        )
        casts[f"t{i}"] = cast
        casts[f"t{i}b"] = {person for person in sorted(cast) if rng.random() < 0.8} | {
            rng.choice(people)
        }
    return casts | {"t0 again": casts["t0"], "solo": {"star"}, "solo again": {"star"}}


def build_title_person_edges(casts: dict[str, set[str]]) -> list[tuple[str, str]]:
    return [(title, person) for title, cast in casts.items() for person in sorted(cast)]


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    chain = range(300)
    star = range(1000, 1050)
    ring = range(2000, 2005)
    edges = [
        *itertools.pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        *itertools.pairwise([*ring, ring[0]]),
    ]
    members = defaultdict(set)
    for node, component in graph.connected_components(
        make_df(spark, "a long, b long", edges * 2)
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [set(chain), set(star), set(ring)]
    assert all(component in nodes for component, nodes in members.items())


def test_shortest_distances_are_minimal_at_any_depth(spark):
    chain = {f"t{i}": {f"p{i}", f"p{i + 1}"} for i in range(12)}
    casts = chain | {"shortcut": {"p1", "p4", "extra"}, "island": {"x", "y"}}
    edges_df = make_df(
        spark, "title string, person string", build_title_person_edges(casts)
    )
    expected = {
        "p0": 0,
        "p1": 1,
        "p2": 2,
        "p3": 3,
        "extra": 2,
        **{f"p{i}": i - 2 for i in range(4, 13)},
    }
    sources_df = make_df(spark, "person string", [("p0",)])
    assert_rows(
        graph.compute_shortest_distances(edges_df, "title", "person", sources_df),
        list(expected.items()),
    )


def test_shortest_distances_traverse_hubs_without_shuffling_edges(
    spark, spread_out, monkeypatch, capsys
):
    people = [f"p{i}" for i in range(3000)]
    titles = [f"t{i}" for i in range(3000)]
    casts = {"crowded": {"busy", *people}} | {
        title: {"busy", f"with {title}"} for title in titles
    }
    edges_df = make_df(
        spark, "title string, person string", build_title_person_edges(casts)
    )
    sources = [("p0",)]
    original_store = Scratch.store_counted
    monkeypatch.setattr(
        Scratch,
        "store_counted",
        lambda scratch, df: df.explain() or original_store(scratch, df),
    )
    distances_df = graph.compute_shortest_distances(
        edges_df, "title", "person", make_df(spark, "person string", sources)
    )
    expected = (
        dict.fromkeys(casts["crowded"], 1)
        | {"p0": 0}
        | {f"with {title}": 2 for title in titles}
    )
    assert dict(distances_df.collect()) == expected
    scan_to_join_plans = re.findall(
        r"ShuffledHashJoin(.*?)InMemoryTableScan", capsys.readouterr().out, re.DOTALL
    )
    assert len(scan_to_join_plans) == 5 and not any(
        "Exchange" in plan for plan in scan_to_join_plans
    )


@pytest.mark.parametrize("iterations", [0, 3, 6])
def test_page_rank_with_hubs_matches_power_iteration(spark, spread_out, iterations):
    node_ids = [f"n{i}" for i in range(1200)]
    edges = build_title_person_edges(
        generate_casts(seed=1)
        | {"crowded": set(node_ids)}
        | {title: {"busy"} for title in node_ids}
    )
    neighbours = defaultdict(list)
    for title, person in edges:
        neighbours["title", title].append(("person", person))
        neighbours["person", person].append(("title", title))
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(iterations):
        scores = {
            node: 0.2 / len(neighbours)
            + 0.8
            * sum(
                scores[neighbour] / len(neighbours[neighbour]) for neighbour in adjacent
            )
            for node, adjacent in neighbours.items()
        }
    ranks_df = centrality.page_rank(
        make_df(spark, "title string, person string", edges), iterations, damping=0.8
    )
    assert_rows(
        ranks_df,
        [(*node, len(neighbours[node]), score) for node, score in scores.items()],
    )


@pytest.mark.parametrize("busy_titles", [0, 1500])
def test_page_rank_materializes_only_titles_and_does_not_shuffle_edges(
    spark, spread_out, monkeypatch, capsys, busy_titles
):
    casts = {
        f"t{i}": {f"p{i * 50 + offset}" for offset in range(100)} for i in range(20)
    }
    casts |= {f"short {i}": {"busy"} for i in range(busy_titles)}
    original_store, store_calls = Scratch.store, []

    def spy_store(scratch, df):
        df.explain()
        plan = capsys.readouterr().out
        stored_df = original_store(scratch, df)
        if "InMemoryTableScan" in plan:
            store_calls.append((plan, stored_df.count()))
        return stored_df

    monkeypatch.setattr(Scratch, "store", spy_store)
    centrality.page_rank(
        make_df(spark, "title string, person string", build_title_person_edges(casts)),
        iterations=6,
        damping=0.85,
    )
    assert {n_rows for _, n_rows in store_calls} == {len(casts)}
    for plan, _ in store_calls:
        scan_to_aggregate_plan = re.search(
            r"partial_sum(.*?)InMemoryTableScan", plan, re.DOTALL
        )[1]
        assert "Exchange" not in scan_to_aggregate_plan


@pytest.mark.parametrize("threshold", [Fraction(1, 5), Fraction(1, 2), Fraction(1)])
def test_similar_sets_match_all_pairs_jaccard(spark, threshold):
    casts = generate_casts(seed=2)
    expected = [
        (a, b, len(cast_a & cast_b), len(cast_a & cast_b) / len(cast_a | cast_b))
        for (a, cast_a), (b, cast_b) in itertools.combinations(sorted(casts.items()), 2)
        if Fraction(len(cast_a & cast_b), len(cast_a | cast_b)) >= threshold
    ]
    members_df = make_df(
        spark, "set string, element string", build_title_person_edges(casts)
    )
    assert expected
    assert_rows(similarity.find_similar_sets(members_df, float(threshold)), expected)


def test_cooccurring_pairs_match_brute_force(spark, spread_out):
    rng = random.Random(3)
    actors = generate_casts(seed=3)
    directors = {
        title: set(rng.sample(["star", "p1", "p2", "d1", "d2"], rng.randint(0, 3)))
        for title in actors
    }
    ratings = {
        title: rng.choice([None, 6.0, 7.5, 9.0]) for title in actors if title != "t1"
    }
    ratings_by_pair = defaultdict(list)
    for title, rating in ratings.items():
        for pair in itertools.product(directors[title], actors[title]):
            ratings_by_pair[pair].append(rating)
    expected = [
        (
            director,
            actor,
            len(pair_ratings),
            mean(filter(None, pair_ratings)) if any(pair_ratings) else None,
        )
        for (director, actor), pair_ratings in ratings_by_pair.items()
        if director != actor and len(pair_ratings) > 1
    ]
    member_rows = [(*edge, True) for edge in build_title_person_edges(directors)] + [
        (*edge, False) for edge in build_title_person_edges(actors)
    ]
    members_df = make_df(
        spark, "group string, member string, is_lead boolean", member_rows
    )
    assert_rows(
        overlap.find_cooccurring_pairs(
            members_df, make_df(spark, "group string, value double", ratings.items())
        ),
        expected,
    )


@pytest.mark.parametrize("networks", [3, 40])
def test_union_sizes_with_large_set_shared_by_few_or_many_owners(spark, networks):
    rng = random.Random(4)
    casts = generate_casts(seed=4) | {"no cast": set()}
    network_titles = {
        network: {"show", *rng.sample(sorted(casts), network % 7)}
        for network in range(networks)
    }
    network_titles |= {-1: {"no cast"}, -2: {"t0", "t0 again", "t1"}}
    owners_df = make_df(
        spark,
        "group string, owner int",
        [
            (title, network)
            for network in network_titles
            for title in network_titles[network]
        ],
    )
    expected_sizes = {
        network: len(set().union(*(casts[title] for title in titles)))
        for network, titles in network_titles.items()
    }
    actual_df = overlap.compute_union_sizes(
        owners_df,
        make_df(
            spark, "group string, member string", build_title_person_edges(casts) * 2
        ),
    )
    assert_rows(
        actual_df, [(network, size) for network, size in expected_sizes.items() if size]
    )
