"""Tests for connected components and spelling clusters against a brute-force union-find reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from pathlib import Path
from threading import current_thread, main_thread

import pytest

from cupel import runtime
from cupel.operators.graph import connected_components
from cupel.operators.spelling import canonical_spellings, typo_links
from cupel.queries.duckdb_views import with_views
from tests.support import assert_same_rows, rows, run_sql


def find_connected_components(edges) -> dict:
    """Map each non-root node to its root, the smallest node in its component."""
    parent = {}

    def find_root(node):
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parent[high] = low
    return {node: find_root(node) for node in parent}


def is_within_edit_distance(a: str, b: str, max_edits: int = 2) -> bool:
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not (a and b and max_edits):
        return len(a) + len(b) <= max_edits
    return any(
        is_within_edit_distance(a[i:], b[j:], max_edits - 1)
        for i, j in [(1, 1), (0, 1), (1, 0)]
    )


def find_similar_pairs(spellings) -> list[tuple[str, str]]:
    blocks = defaultdict(set)
    for block, text in spellings:
        blocks[block].add(text)
    return [
        pair
        for texts in blocks.values()
        for pair in combinations(texts, 2)
        if is_within_edit_distance(*pair)
    ]


@pytest.mark.parametrize("min_links_to_prune", [0, 10**6])
def test_connected_components_on_chain_star_and_random_graphs(
    frame, min_links_to_prune
):
    rng = random.Random(6)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((399, node) for node in range(200, 399)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    result_df = connected_components(
        frame("a int, b int", [*edges, (None, 1)]), min_links_to_prune
    )
    assert_same_rows(result_df, find_connected_components(edges).items())


def test_connected_components_cleans_up_unused_intermediate_tables(
    frame, monkeypatch, tmp_path
):
    edges_df = frame("a int, b int", pairwise(random.Random(1).sample(range(40), 40)))
    shared = runtime.shared_folder(edges_df.sparkSession)
    monkeypatch.setattr(
        runtime,
        "shared_folder",
        lambda _: tmp_path if current_thread() is main_thread() else shared,
    )
    result_df = connected_components(edges_df)
    assert {Path(file).parent.name for file in result_df.inputFiles()} == {
        folder.name for folder in tmp_path.iterdir()
    }
    assert result_df.filter("component = 0").count() == 39


def test_typo_links_yield_same_components_as_brute_force(frame):
    rng = random.Random(7)
    sparse = {
        (n, f"{n}" * 3 + "".join(rng.choices("ab😀", k=rng.randrange(9))))
        for n in [*range(9)] * 12
    }
    short = {(9, text) for text in ["", "x", "xy", "xyzw", "qqqq"]}
    # These strings share their first segment, making its bucket too large for pairwise comparison.
    suffixes = rng.sample(list(product("cdefghijklmnopqrstuv", repeat=4)), 90)
    hot_bucket = {(10, "zz" + "".join(letters)) for letters in suffixes}
    spellings = sorted(sparse | short | hot_bucket)
    edges = rows(typo_links(frame("block int, text string", spellings), tile_size=4))
    assert all(is_within_edit_distance(*edge) for edge in edges)
    assert find_connected_components(edges) == find_connected_components(
        find_similar_pairs(spellings)
    )


def test_canonical_spellings_ignore_case_accents_unicode_form_and_whitespace(frame):
    cities = ["são paulo", "são paulo", "SÃO PAULO", " sa\u0303o   paulo ", "sao paulo"]
    df = frame(
        "state string, city string",
        [*(("SP", city) for city in cities), ("RJ", "SAO PAULO"), ("SP", None)],
    )
    result_df = (
        canonical_spellings(df, "state", "city")
        .select("state", "folded", "standard")
        .distinct()
    )
    assert_same_rows(
        result_df, [("SP", "sao paulo", "são paulo"), ("RJ", "sao paulo", "SAO PAULO")]
    )


@pytest.mark.query("city_spelling_clusters")
def test_city_clusters(answer, data_dir):
    sql = with_views(
        "SELECT geolocation_zip_code_prefix, geolocation_city FROM typed_geolocation"
    )
    _, locations = run_sql(data_dir, sql)
    spellings = [
        (zip_code, city.lower().strip(" "))
        for zip_code, city in locations
        if None not in (zip_code, city)
    ]
    counts = Counter(text for _, text in spellings)
    roots = find_connected_components(find_similar_pairs(spellings))
    clusters = defaultdict(list)
    for text in sorted(counts, key=lambda text: (-counts[text], text)):
        clusters[roots.get(text, text)].append(text)
    expected = [
        (text, counts[text], texts[0], len(texts))
        for texts in clusters.values()
        for text in texts
    ]
    assert_same_rows(answer.rows, expected)
