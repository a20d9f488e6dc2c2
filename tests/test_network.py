"""Tests for the network jobs, using reference graph algorithms and synthetic graphs."""

import random
from collections import defaultdict
from itertools import combinations_with_replacement

import pytest

from fundtally.operators import propagation
from fundtally.operators.graphs import (
    find_cyclic_components,
    connected_components,
    compute_hop_distances,
    to_undirected_edges,
)
from fundtally.plans.analyses import funds
from fundtally.plans.network.collaboration import (
    collaboration_clusters,
    participant_influence,
)
from fundtally.plans.network.conflicts import (
    assessor_author_distance,
    bias_adjusted_rings,
    detect_collusion_rings,
    review_ring_detection,
)
from fundtally.sources.tables import read_table
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    query_tables,
    read_table_rows,
    table,
)


def build_adjacency_sets(edges) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src != dst and None not in (src, dst):
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return adjacency


def hops_from(start: int, adjacency) -> dict[int, int]:
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def load_teams(data_dir) -> list[list[int | None]]:
    ideas = read_table_rows(data_dir, "ideas")
    return [
        [
            idea["author_id"],
            *(person and person["id"] for person in idea["contributors"] or []),
        ]
        for idea in ideas
    ]


def create_links_df(spark, edges):
    return to_undirected_edges(
        spark.createDataFrame(edges, "one bigint, other bigint"), "one", "other"
    )


def test_collaboration_clusters_match_bfs(spark, dirty):
    adjacency = build_adjacency_sets(
        (src, dst) for team in load_teams(dirty) for src in team for dst in team
    )
    expected = {}
    for person in sorted(
        {person for team in load_teams(dirty) for person in team} - {None}
    ):
        if person not in expected:
            cluster = hops_from(person, adjacency)
            expected |= {member: (member, person, len(cluster)) for member in cluster}
    assert_rows(collaboration_clusters(spark, dirty), expected.values())


def test_connected_components_handles_long_chain_and_large_star(spark):
    edges_df = create_links_df(
        spark, [(n, n + 1) for n in range(999)] + [(-7, -n) for n in range(1, 501)]
    )
    chain = [(n, 0, 1000) for n in range(1000)]
    star = [(-n, -500, 500) for n in range(1, 501)]
    assert_rows(connected_components(edges_df), chain + star)


def test_influence_matches_pagerank_when_high_degree_nodes_are_split(
    spark, dirty, monkeypatch
):
    monkeypatch.setattr(propagation, "EDGES_PER_BUNDLE", 4)
    adjacency = build_adjacency_sets(
        (author, person)
        for author, *contributors in load_teams(dirty)
        for person in contributors
    )
    rank = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(20):
        contribs = {
            person: value / len(adjacency[person]) for person, value in rank.items()
        }
        rank = {
            person: 0.15 / len(rank)
            + 0.85 * sum(contribs[src] for src in adjacency[person])
            for person in rank
        }
    expected = [
        (person, len(adjacency[person]), value) for person, value in rank.items()
    ]
    assert_rows(participant_influence(spark, dirty), expected, tolerance=1e-15)


def test_isolated_participants_have_singleton_clusters_and_no_influence(spark):
    source = {
        "ideas": table(
            spark,
            "ideas",
            "author_id contributors",
            [(1, [(1,)]), (None, [(2,)]), (None, None)],
        )
    }
    assert_rows(collaboration_clusters(spark, source), [(1, 1, 1), (2, 2, 1)])
    assert_rows(participant_influence(spark, source), [])


@pytest.mark.parametrize("max_hops", [0, 1, 2, 4])
def test_hop_distances_match_bfs(spark, max_hops):
    rng = random.Random(5)
    edges = [(rng.randrange(70), rng.randrange(70)) for _ in range(60)] + [
        (3, n) for n in range(0, 70, 6)
    ]
    adjacency = build_adjacency_sets(edges)
    pairs_df = spark.createDataFrame(
        combinations_with_replacement(range(72), 2), "low bigint, high bigint"
    )
    reachable = [
        (low, *node_hops)
        for low in range(72)
        for node_hops in hops_from(low, adjacency).items()
    ]
    expected = [
        (low, high, hops)
        for low, high, hops in reachable
        if low <= high and hops <= max_hops
    ]
    assert_rows(
        compute_hop_distances(pairs_df, create_links_df(spark, edges), max_hops),
        expected,
    )


def test_campaign_overlap_matches_sql_across_multiple_tiles(spark, dirty, monkeypatch):
    monkeypatch.setattr(funds, "CAMPAIGNS_PER_TILE", 1)
    assert_matches_sql(
        funds.campaign_overlap(spark, dirty), funds.campaign_overlap, dirty
    )


def test_assessor_author_distance_is_limited_to_three_hops(spark):
    chain = [(10 * author, author, [(author + 1,)]) for author in (1, 2, 3, 4)]
    source = {
        "ideas": table(spark, "ideas", "idea_id author_id contributors", chain),
        "assessments": table(
            spark,
            "assessments",
            "proposal_id assessor_id",
            [(10, n) for n in (1, 2, 2, 4, 5, 9)],
        ),
    }
    distances_df = assessor_author_distance(spark, source).select(
        "proposal_id", "assessor_id", "author_id", "hops"
    )
    assert_rows(distances_df, [(10, 1, 1, 0), (10, 2, 1, 1), (10, 4, 1, 3)])


def test_review_ring_detection_matches_hand_computed_example(spark):
    proposals = {10 * author + n: author for author in range(1, 7) for n in range(2)}
    baseline_reviews = [(proposal, 1000 + proposal, 3.0) for proposal in proposals]
    # 1 overrates 2 by exactly the threshold and 2 overrates 3. Both 2 and 3 overrate 1, so each
    # one's score raises the baseline that the other is compared against.
    ring_reviews = [
        (20, 1, 4.0),
        (21, 1, 3.0),
        (30, 2, 5.0),
        (30, 2, 4.0),
        (31, 2, 5.0),
        (31, 2, NAN),
    ]
    ring_reviews += [(10, 3, 5.0), (11, 3, 5.0), (10, 2, 5.0), (11, 2, 5.0)]
    # 4 never reciprocates, 6 reciprocates only once, and self-reviews are ignored.
    other_reviews = [
        (40, 3, 5.0),
        (41, 3, 5.0),
        (60, 5, 5.0),
        (61, 5, 5.0),
        (50, 6, 5.0),
        (20, 2, 5.0),
        (20, None, 5.0),
    ]
    source = {
        "assessments": table(
            spark, "assessments", "proposal_id assessor_id impact", baseline_reviews
        ),
        "peer_reviews": table(
            spark,
            "peer_reviews",
            "proposal_id assessor_id impact",
            ring_reviews + other_reviews,
        ),
        "ideas": table(spark, "ideas", "idea_id author_id", proposals.items()),
    }
    assert_rows(
        review_ring_detection(spark, source),
        [(1, 1, 3, 1, 0.5), (2, 1, 3, 2, 1.375), (3, 1, 3, 1, 1.0)],
    )


def test_detects_injected_ring_but_not_lenient_or_unreciprocated_assessors(spark):
    rng = random.Random(11)
    ring = [1, 2, 3]
    lenient_ids = [4, 5]
    unreciprocated_id = 6
    unbiased_ids = range(100, 130)
    proposals = {10 * author + n: author for author in range(1, 40) for n in range(3)}
    reviews = []
    for proposal, author in proposals.items():
        biases = dict.fromkeys(rng.sample(unbiased_ids, 8), 0.0) | dict.fromkeys(
            lenient_ids, 1.5
        )
        biases |= dict.fromkeys(
            [*ring, unreciprocated_id], 1.5 if author in ring else 0.0
        )
        quality = rng.uniform(2, 3)
        reviews += [
            (proposal, assessor, quality + bias + rng.gauss(0, 0.1))
            for assessor, bias in biases.items()
        ]
    source = {
        "assessments": table(
            spark,
            "assessments",
            "proposal_id assessor_id impact",
            [*reviews, (None, None, None)],
        ),
        "ideas": table(spark, "ideas", "idea_id author_id", proposals.items()),
    }
    rows = bias_adjusted_rings(spark, source).collect()
    members = [
        (row.ring_id, row.person_id, row.ring_size, row.inside_reviews) for row in rows
    ]
    assert_rows(members, [(1, person, 3, 18) for person in ring])
    assert (
        rows[0].inside_mean > rows[0].outside_mean + 1
        and rows[0].lift > 1
        and rows[0].z_score > 5
    )


def test_detects_repeated_directed_cycle_but_not_one_off_exchange(spark):
    proposals = {10 * author + n: author for author in range(1, 9) for n in range(2)}
    baseline_reviews = [
        (proposal, 1000 * proposal + n, 2.0) for proposal in proposals for n in range(2)
    ]
    biased_pairs = [(1, 2), (2, 3), (3, 1), (3, 4)]
    repeated = [
        (10 * author + n, assessor, 5.0)
        for assessor, author in biased_pairs
        for n in (0, 1)
    ]
    unbiased = [
        (10 * author + n, assessor, 2.0)
        for assessor, author in [(7, 8), (8, 7)]
        for n in (0, 1)
    ]
    one_off = [(50, 6, 5.0), (60, 5, 5.0)]
    source = {
        "assessments": table(
            spark, "assessments", "proposal_id assessor_id impact", baseline_reviews
        ),
        "peer_reviews": table(
            spark,
            "peer_reviews",
            "proposal_id assessor_id impact",
            [*repeated, *unbiased, *one_off],
        ),
        "ideas": table(spark, "ideas", "idea_id author_id", proposals.items()),
    }
    # All six reviews have a raw lift of 3, but two are by an assessor whose reviews outside the ring imply a bias of 2.
    rings_df = bias_adjusted_rings(spark, source).drop("z_score")
    assert_rows(rings_df, [(n, 1, 3, 6, 5.0, 2.0, 7 / 3) for n in (1, 2, 3)])


def test_detects_only_injected_ring_in_sample_data(spark, medium):
    low_rated_sql = """
        SELECT author_id, [min(idea_id), max(idea_id)] FROM ideas
        WHERE author_id IS NOT NULL
          AND idea_id IN (SELECT proposal_id FROM assessments GROUP BY 1 HAVING max(impact) < 4)
        GROUP BY 1 HAVING count(DISTINCT idea_id) > 1 ORDER BY 1 DESC LIMIT 4"""
    ring = dict(query_tables(medium, low_rated_sql)[1])
    # These reviews are synthetic.
    ring_reviews = [
        (proposal, member, 5.0)
        for author in ring
        for proposal in ring[author]
        for member in ring
        if member != author
    ]
    injected_df = table(
        spark, "assessments", "proposal_id assessor_id impact", ring_reviews
    )
    rings_df = detect_collusion_rings(
        read_table(spark, medium, "assessments").union(injected_df),
        read_table(spark, medium, "ideas"),
    )
    assert_rows(
        rings_df.select("person_id", "ring_size"), [(member, 4) for member in ring]
    )


def make_review_ring_tables(spark) -> dict:
    proposals = {10 * author + n: author for author in (1, 2, 3) for n in range(2)}
    baseline_reviews = [
        (proposal, 1000 * proposal + n, 2.0) for proposal in proposals for n in range(2)
    ]
    ring_reviews = [
        (proposal, author % 3 + 1, 5.0) for proposal, author in proposals.items()
    ]
    return {
        "assessments": table(
            spark,
            "assessments",
            "proposal_id assessor_id impact",
            baseline_reviews + ring_reviews,
        ),
        "ideas": table(spark, "ideas", "idea_id author_id", proposals.items()),
    }


def test_review_ring_detection_does_not_broadcast(spark, written_plans):
    rings_df = review_ring_detection(spark, make_review_ring_tables(spark))
    assert_rows(rings_df, [(person, 1, 3, 1, 3.0) for person in (1, 2, 3)])
    assert not any(
        "Broadcast" in plan for plan in [*written_plans, get_physical_plan(rings_df)]
    )


def test_bias_adjusted_rings_does_not_broadcast(spark, written_plans):
    rings_df = bias_adjusted_rings(spark, make_review_ring_tables(spark)).drop(
        "z_score"
    )
    assert_rows(rings_df, [(person, 1, 3, 6, 5.0, 2.0, 3.0) for person in (1, 2, 3)])
    assert not any(
        "Broadcast" in plan for plan in [*written_plans, get_physical_plan(rings_df)]
    )


def test_cyclic_components_match_nontrivial_strongly_connected_components(spark):
    rng = random.Random(8)
    successors = defaultdict(set)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(55)] + [
        (5, 100),
        (130, 200),
    ]
    edges += [(100 + n, 100 + (n + 1) % 60) for n in range(60)] + [
        (200, 201),
        (201, 200),
    ]
    for src, dst in edges:
        successors[src].add(dst)
    reachable = {node: hops_from(node, successors) for node in range(202)}
    components = {
        node: [dst for dst in hops if node in reachable[dst]]
        for node, hops in reachable.items()
    }
    expected = [
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    ]
    assert_rows(
        find_cyclic_components(
            spark.createDataFrame(edges, "source bigint, target bigint")
        ),
        expected,
    )
