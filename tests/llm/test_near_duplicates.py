"""Test near-duplicate clustering, hashing and connected components against brute-force implementations."""

import math
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    replace_random_words,
    reference_connected_components,
    generate_text,
    shingles,
)
from tests.support import assert_matches_sql, data_folder, make_df, collect_sorted_rows
from wishlake.llm import clusters, near_duplicates
from wishlake.llm.components import connected_components
from wishlake.llm.hashing import MinHasher, shingle_set
from wishlake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    min_half_keys,
)
from wishlake.scratch import Workspace


def assert_duplicate_groups(spark, texts):
    shingle_sets = list(map(shingles, texts))
    edges = [
        (left, right)
        for left, right in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[left]
        and 5 * len(shingle_sets[left] & shingle_sets[right])
        >= 4 * len(shingle_sets[left] | shingle_sets[right])
    ]
    cluster_ids = reference_connected_components(range(len(shingle_sets)), edges)
    actual = find_near_duplicates(documents(spark, texts)).drop("text")
    assert collect_sorted_rows(actual) == [
        (doc_id, len(shingle_sets[doc_id]), cluster_id, cluster_id == doc_id)
        for doc_id, cluster_id in cluster_ids.items()
    ]
    return cluster_ids


def test_clusters_duplicates_transitive_matches_and_pairs_at_threshold(spark, random):
    chain = [generate_text(random, 300)]
    for _ in range(12):
        chain.append(replace_random_words(random, chain[-1], 5))
    random.shuffle(chain)
    # Each full text has 100 shingles; the truncated versions share exactly 80 and 79 of them.
    at_threshold = generate_text(random, 104).split()
    below_threshold = generate_text(random, 104).split()
    boundary_texts = [
        " ".join(tokens)
        for tokens in (
            at_threshold,
            at_threshold[:84],
            below_threshold,
            below_threshold[:83],
        )
    ]
    edge_case_texts = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\t\x0bWORDS",
        "two words more",
        "É",
        "é",
    ]
    repeated_word_texts = ["no no no", "no no no no", "a very good", "a very very good"]
    cluster_ids = assert_duplicate_groups(
        spark, [*boundary_texts, *edge_case_texts, *repeated_word_texts, *chain]
    )
    assert [cluster_ids[doc_id] for doc_id in range(4)] == [0, 0, 2, 3]


@pytest.mark.parametrize(
    "max_visits", [math.inf, 0], ids=["into blocks", "by rare shingles"]
)
def test_splitting_large_group_preserves_matches_near_threshold(
    spark, random, monkeypatch, max_visits
):
    monkeypatch.setattr(clusters, "BLOCK_WEIGHT", 15_000)
    monkeypatch.setattr(clusters, "MAX_VISITS", max_visits)
    original = generate_text(random, 200)
    variants = [
        replace_random_words(random, original, random.randrange(1, 9))
        for _ in range(120)
    ]
    cluster_ids = assert_duplicate_groups(
        spark,
        variants
        + [replace_random_words(random, text, 2) for text in variants]
        + [original] * 50,
    )
    assert 10 < len(set(cluster_ids.values())) < 120


def test_finds_duplicate_templated_pages_without_all_pairs_comparison(
    spark, random, monkeypatch
):
    monkeypatch.setattr(clusters, "BLOCK_WEIGHT", 15_000)
    tile_row_counts = []
    original_links_in_tiles = clusters._links_in_tiles

    def spy_links_in_tiles(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_links_in_tiles(tiles, *args)

    monkeypatch.setattr(clusters, "_links_in_tiles", spy_links_in_tiles)
    template = generate_text(random, 100)
    pages = [
        f"{template} {generate_text(random, random.randrange(15, 40))}"
        for _ in range(400)
    ]
    texts = pages + [f"{page} again" for page in pages[:50]]
    assert len(set(assert_duplicate_groups(spark, texts).values())) == len(pages)
    assert sum(tile_row_counts) < 2 * len(texts)


def test_cluster_is_not_expanded_in_buckets_shared_with_non_duplicates(
    spark, random, monkeypatch
):
    monkeypatch.setattr(clusters, "BLOCK_WEIGHT", 200_000)
    max_bucket_sizes = []
    original_mean_visits = clusters._mean_visits

    def spy_mean_visits(bucket_members, blocks):
        max_bucket_sizes.append(
            max(
                count
                for _, count in collect_sorted_rows(
                    bucket_members.groupBy("bucket").count()
                )
            )
        )
        return original_mean_visits(bucket_members, blocks)

    monkeypatch.setattr(clusters, "_mean_visits", spy_mean_visits)
    original = generate_text(random, 200)
    duplicates = [f"{original} copy{index}" for index in range(300)]
    non_duplicates = [f"{original} {generate_text(random, 80)}" for _ in range(5)]
    assert len(
        set(assert_duplicate_groups(spark, duplicates + non_duplicates).values())
    ) == 1 + len(non_duplicates)
    assert max(max_bucket_sizes) < len(duplicates) / 10


def collect_rare_shingle_buckets(spark, shingle_sets, threshold):
    rows = [
        (node, np.array(sorted(hashes), np.uint64).tobytes())
        for node, hashes in enumerate(shingle_sets)
    ]
    with Workspace(spark, "test") as workspace:
        df = make_df(spark, "node bigint, shingles binary", rows)
        return collect_sorted_rows(
            clusters.rare_shingle_buckets(df, threshold, workspace)
        )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)], ids=str
)
def test_all_pairs_meeting_threshold_share_a_rare_shingle(spark, random, threshold):
    shingle_sets = [
        set(random.sample(range(12), random.randint(1, 10))) for _ in range(300)
    ]
    buckets = [set() for _ in shingle_sets]
    for node, bucket in collect_rare_shingle_buckets(spark, shingle_sets, threshold):
        buckets[node].add(bucket)
    pairs = combinations(range(len(shingle_sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert edges and all(buckets[a] & buckets[b] for a, b in edges)


def test_template_shingles_do_not_create_buckets(spark, random):
    template = generate_text(random, 100)
    pages = [
        f"{template} page{index} {generate_text(random, 14)}" for index in range(100)
    ]
    shingle_sets = [
        shingle_set(text.encode(), 5).tolist() for text in [*pages, f"{pages[0]} again"]
    ]
    bucket_members = collect_rare_shingle_buckets(spark, shingle_sets, Fraction(4, 5))
    assert {node for node, _ in bucket_members} == {0, 100}
    assert set(Counter(bucket for _, bucket in bucket_members).values()) == {2}


@pytest.mark.parametrize("width", [1, 3, 5, 8, 13])
def test_shingle_hashes_do_not_collide(width):
    texts = [
        b" ".join(words)
        for length in range(1, width + 1)
        for words in product([b"a", b"b"], repeat=length)
    ]
    assert len({shingle_set(text, width).item() for text in texts}) == len(texts)
    assert shingle_set(b" ", width).size == 0


def test_minhash_key_collision_rate_matches_theory():
    rng = np.random.default_rng(1)
    hasher = MinHasher(keys=20, rows=4)
    collision_counts = []
    for _ in range(2_000):
        values = rng.integers(0, 2**64, 200, np.uint64)
        left_keys, right_keys = hasher.keys([values[:185], values[15:]])
        collision_counts.append((left_keys == right_keys).sum())
    probability = 0.85**4
    assert np.mean(collision_counts) == pytest.approx(20 * probability, rel=0.02)
    assert np.var(collision_counts) == pytest.approx(
        20 * probability * (1 - probability), rel=0.1
    )
    assert min_half_keys(0.85, 1e-5) == 20


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark, random):
    text = generate_text(random, 200)
    other_text = generate_text(random, 200)
    rows = [
        (None, text, "a"),
        (7, replace_random_words(random, text, 1), "b"),
        (3, other_text, "c"),
        (3, other_text, "c"),
        (None, None, "d"),
    ]
    docs = make_df(spark, "doc_id bigint, text string, kept string", rows)
    assert collect_sorted_rows(drop_near_duplicates(docs).select("doc_id", "kept")) == [
        (None, "d"),
        (3, "c"),
        (7, "b"),
    ]


def test_connected_components_on_long_path_star_and_self_loops(spark, random):
    path = random.sample(range(1_000), 40)
    edges = [
        *pairwise(path),
        *((2_500, leaf) for leaf in range(2_000, 3_000)),
        (5_000, 5_000),
        (4_001, 4_000),
    ] * 2
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Workspace(spark, "test") as workspace:
        actual = collect_sorted_rows(
            connected_components(
                make_df(spark, "one bigint, other bigint", edges), workspace
            )
        )
    assert actual == sorted(
        (node, component_id)
        for node, component_id in component_ids.items()
        if node != component_id
    )


def test_near_duplicate_groups_match_sql_on_fixture_data(spark):
    sf_dir = data_folder("sf0.01")
    groups = near_duplicates.near_duplicate_groups(spark, sf_dir)
    assert_matches_sql(groups, near_duplicates.NEAR_DUPLICATE_GROUPS_SQL, sf_dir)
