"""Compare spatial and graph searches over the station network with brute-force reference implementations."""

import math
import random
from collections import Counter

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gaugebook import limits
from gaugebook.functions.sphere import HALF_CIRCUMFERENCE_KM, distance_km
from gaugebook.kernels import graph_blocks
from gaugebook.operators.grid import LOCATION_COLUMNS, to_points
from gaugebook.operators.patches import merge_equivalent_points
from gaugebook.operators.proximity import pairs_within_radius
from gaugebook.operators.stations import get_station_sites
from gaugebook.plans import distances
from gaugebook.sources.archive import ParquetArchive
from gaugebook.workspace import materialize
from tests import awkward
from tests.builders import station_line, write_tables
from tests.comparing import assert_matches_sql_definition, rows_of, sql_rows

AdjacencyMap = dict[str, dict[str, float]]


@pytest.fixture(scope="module")
def shapes_dir(tmp_path_factory) -> str:
    """Write synthetic sites: a chain across the antimeridian, a ring around a pole, and barely connected clusters."""
    rng = random.Random(2)
    coordinates = [
        (10.0, (179.5 + step * 0.008 + 180) % 360 - 180) for step in range(130)
    ]
    coordinates += [(-89.98, lon) for lon in range(-180, 180, 20)]
    for lon in (0.0, 0.0125, 0.06, 0.107):
        coordinates += [
            (20 + rng.random() * 0.004, lon + rng.random() * 0.004) for _ in range(25)
        ]
    coordinates += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    coordinates += rng.choices(coordinates, k=40)
    gsn_indices = {0, 70, 135, 150, 151, *range(len(coordinates) - 4, len(coordinates))}
    station_numbers = rng.sample(range(10_000), len(coordinates))
    lines = [
        station_line(
            f"X{number % 3}{number:09d}",
            lat,
            lon,
            gsn="GSN" if index in gsn_indices else "",
        )
        for index, (number, (lat, lon)) in enumerate(zip(station_numbers, coordinates))
    ]
    return write_tables(
        tmp_path_factory.mktemp("shapes"),
        station_lines=lines + awkward.build_tables()["station_lines"],
    )


@pytest.fixture(params=["sample", "shapes", "shapes_with_low_limits"])
def network_dir(request) -> str:
    if request.param.endswith("low_limits"):
        request.getfixturevalue("low_limits")
    return request.getfixturevalue(
        "sample_dir" if request.param == "sample" else "shapes_dir"
    )


def build_adjacency_map(data_dir: str, radius_km: float) -> AdjacencyMap:
    adjacency = {
        site: {} for (site,) in sql_rows("SELECT station_id FROM sites", data_dir)
    }
    for site, neighbour, distance in sql_rows(
        f"FROM site_pairs WHERE distance_km <= {radius_km}", data_dir
    ):
        adjacency[site][neighbour] = distance
    return adjacency


def breadth_first_search(
    adjacency: AdjacencyMap, seeds: list[str]
) -> dict[str, tuple[int, str]]:
    visited = {seed: (0, seed) for seed in seeds}
    queue = sorted(visited)
    for site in queue:
        for neighbour in adjacency[site].keys() - visited.keys():
            visited[neighbour] = (visited[site][0] + 1, visited[site][1])
            queue.append(neighbour)
    return visited


def reference_connected_components(adjacency: AdjacencyMap) -> dict[str, str]:
    components = {}
    for site in sorted(adjacency):
        if site not in components:
            components.update(
                dict.fromkeys(breadth_first_search(adjacency, [site]), site)
            )
    return components


def test_colocated_groups_match_connected_components(spark, network_dir):
    components = reference_connected_components(build_adjacency_map(network_dir, 1))
    sizes = Counter(components.values())
    expected = sorted(
        (site, component, sizes[component]) for site, component in components.items()
    )
    assert rows_of(distances.colocated_station_groups(spark, network_dir)) == expected


def test_hop_counts_match_breadth_first_search(spark, network_dir):
    adjacency = build_adjacency_map(network_dir, 5)
    seeds = [
        site
        for (site,) in sql_rows(
            "SELECT station_id FROM sites WHERE gsn_flag = 'GSN'", network_dir
        )
    ]
    visited = breadth_first_search(adjacency, seeds)
    expected = sorted((site, *visited.get(site, (None, None))) for site in adjacency)
    assert rows_of(distances.reference_network_hops(spark, network_dir)) == expected


def test_thinning_keeps_independent_set_and_assigns_nearest_kept_site(
    spark, network_dir
):
    adjacency = build_adjacency_map(network_dir, 10)
    result = rows_of(distances.station_network_thinning(spark, network_dir))
    kept_ids = {site for site, is_kept, _ in result if is_kept}
    assert [site for site, _, _ in result] == sorted(adjacency)
    for site, is_kept, kept_id in result:
        kept_neighbours = sorted(
            (round(km, 6), other)
            for other, km in adjacency[site].items()
            if other in kept_ids
        )
        assert (
            (not kept_neighbours and kept_id == site)
            if is_kept
            else kept_id == kept_neighbours[0][1]
        )


def test_thinning_is_independent_of_partitioning(spark, shapes_dir, configure):
    baseline = rows_of(distances.station_network_thinning(spark, shapes_dir))
    configure(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": "false"}
    )
    assert rows_of(distances.station_network_thinning(spark, shapes_dir)) == baseline


@pytest.mark.parametrize(
    "job",
    [
        distances.nearest_stations,
        distances.closest_station_pairs,
        distances.closest_pair_per_country,
        distances.station_pairs_within_radius,
    ],
)
@pytest.mark.parametrize("is_tiny", [False, True])
def test_proximity_jobs_match_sql_definition(spark, shapes_dir, tmp_path, job, is_tiny):
    distant_stations = [
        station_line("AA1", 0.0, 0.0),
        station_line("AA2", 0.0, 180.0),
        station_line("BB1", 90.0, 7.0),
    ]
    data_dir = (
        write_tables(tmp_path, station_lines=distant_stations)
        if is_tiny
        else shapes_dir
    )
    assert_matches_sql_definition(job, job(spark, data_dir), data_dir)


def test_merging_equivalent_points_preserves_all_edges(spark, shapes_dir, configure):
    configure({limits.DENSE_CELL_LOCATIONS.key: 2})
    points_df = materialize(
        to_points(get_station_sites(ParquetArchive(spark, shapes_dir).stations()))
    )
    merged_df = merge_equivalent_points(points_df, 5.0)
    assert (
        merged_df.select(*LOCATION_COLUMNS).distinct().count()
        < points_df.select(*LOCATION_COLUMNS).distinct().count() - 10
    )
    expected = sql_rows(
        "SELECT id1, id2 FROM site_pairs WHERE id1 < id2 AND distance_km <= 5 ORDER BY ALL",
        shapes_dir,
    )
    assert rows_of(pairs_within_radius(merged_df, 5.0).select("id1", "id2")) == expected


def test_distance_matches_closed_form_values(spark):
    cases = {
        (0.0, 0.0, 0.0, 0.0): 0,
        (0.0, 179.5, 0.0, -179.5): HALF_CIRCUMFERENCE_KM / 180,
        (90.0, 0.0, 0.0, 33.0): HALF_CIRCUMFERENCE_KM / 2,
        **{
            (step / 7, 10.0, -step / 7, -170.0): HALF_CIRCUMFERENCE_KM
            for step in range(0, 600, 25)
        },
    }
    actual = (
        spark.range(1).select(*(distance_km(*map(lit, case)) for case in cases)).first()
    )
    assert list(actual) == pytest.approx(list(cases.values()), rel=1e-7)
    assert max(actual) <= math.pi * 6373


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.sampled_from("abcdefghijkl")] * 2), min_size=1), st.data()
)
def test_graph_kernels_match_reference_on_arbitrary_graphs(edges, data):
    symmetric_edges = edges + [edge[::-1] for edge in edges]
    adjacency = {
        node: {dst: 1 for src, dst in symmetric_edges if src == node}
        for node, _ in symmetric_edges
    }
    (components_pdf,) = graph_blocks.stars(
        [pd.DataFrame(edges, columns=["source", "target"])]
    )
    assert dict(
        zip(components_pdf.node, components_pdf.root)
    ) == reference_connected_components(adjacency)

    seeds = data.draw(
        st.lists(st.sampled_from(sorted(adjacency)), min_size=1, unique=True)
    )
    frontier_pdf = pd.DataFrame({"node": seeds, "hops": 0, "origin": seeds})
    hops_pdf = graph_blocks.flood(
        (0,), pd.DataFrame(symmetric_edges, columns=["source", "target"]), frontier_pdf
    )
    assert dict(
        zip(hops_pdf.node, zip(hops_pdf.hops, hops_pdf.origin))
    ) == breadth_first_search(adjacency, seeds)
