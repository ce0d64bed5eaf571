"""Test connected components, identity groups and roadwork zones against a breadth-first search."""

import math
import random
import re
from collections import defaultdict
from itertools import product

from tallyard.operators.components import connected_components
from tallyard.plans.identities import identity_link_groups
from tallyard.plans.roadworks import roadwork_zones
from tallyard.sources.datasets import IDENTITIES, ROADWORKS
from tallyard.sources.files import literal_table
from tests.support import assert_same_rows, has_valid_coordinates, read_rows


def find_connected_components(nodes, edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited = set(nodes)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        yield frozenset(component)


def assert_components_match(spark, edges):
    actual = defaultdict(list)
    edges_df = literal_table(spark, edges, "src bigint, dst bigint")
    for node, component in connected_components(edges_df).collect():
        actual[component].append(node)
    expected = find_connected_components(
        {node for a, b in edges if a != b for node in (a, b)}, edges
    )
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-500, 500), 1000)
    edges = [*zip(chain, chain[1:]), *((2000, leaf) for leaf in range(2001, 2600))]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)
    ]
    assert_components_match(spark, [*edges, *edges[:10], (9000, 9000)])


def test_graph_contraction_converges_without_broadcast_joins(spark, as_if_large):
    assert_components_match(spark, [(1, 2), (2, 3), (3, 1), (3, 4), (8, 9)])


def test_groups_identities_by_shared_national_id_or_card_number(spark, data_dir):
    rows = read_rows(data_dir, IDENTITIES)
    edges = [
        (row["identity_id"], (column, row[column]))
        for row in rows
        for column, pattern in (
            ("national_id", "[0-9]{11}"),
            ("cc_number", "[0-9]{12,19}"),
        )
        if re.fullmatch(pattern, row[column] or "") and int(row[column])
    ]
    expected = []
    for component in find_connected_components(
        (row["identity_id"] for row in rows), edges
    ):
        members = [node for node in component if isinstance(node, int)]
        expected += [(member, min(members), len(members)) for member in members]

    assert_same_rows(identity_link_groups(spark, data_dir).collect(), expected)


def test_groups_adjacent_grid_cells_into_zones(spark, data_dir):
    cells = defaultdict(list)
    for row in read_rows(data_dir, ROADWORKS):
        if has_valid_coordinates(row["start_lat"], row["start_lng"]):
            cell = math.floor(row["start_lat"] * 32), math.floor(row["start_lng"] * 32)
            cells[cell].append(row["work_id"])
    edges = [
        ((y, x), (y + dy, x + dx))
        for (y, x), dy, dx in product(cells, (-1, 0, 1), (-1, 0, 1))
        if (y + dy, x + dx) in cells
    ]
    expected = []
    for zone in find_connected_components(cells, edges):
        work_ids = [work_id for cell in zone for work_id in cells[cell]]
        expected += [
            (work_id, min(work_ids), len(work_ids), len(zone)) for work_id in work_ids
        ]

    assert_same_rows(roadwork_zones(spark, data_dir).collect(), expected)
