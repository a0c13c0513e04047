"""Tests for SimHash fingerprints, anchor blocking and connected components against brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from shelfcast.llm import queries, simhash_dedup
from shelfcast.llm.components import (
    EDGE_SCHEMA,
    TILE_KEY,
    connected_components,
    split_into_tiles,
)
from shelfcast.llm.simhash_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from shelfcast.session import create_small_dataframe
from tests.llm.corpora import (
    find_component_roots,
    create_df,
    sort_rows,
    random_text,
    collect_sorted_tuples,
)


def simhash(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def brute_force(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    roots = find_component_roots(
        find_near_duplicate_pairs(value for _, value in fingerprints)
    )
    cluster_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        cluster_ids.setdefault(roots.get(value, value), doc_id)
    return [
        (doc_id, value, cluster_ids.get(roots.get(value, value)))
        for doc_id, value in fingerprints
    ]


def make_edge_case_rows():
    words = random_text(1, 600).split()
    variants = [
        " ".join(words[:pos] + ["edit"] * 2 + words[pos + 2 :])
        for pos in range(0, 600, 10)
    ]
    rows = [(100 + ix, text) for ix, text in enumerate(variants)]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (5, "one"),
        (6, "É b"),
        (7, "é\tB"),
    ]
    rows += [
        (8, random_text(8, 70_000)),
        (9, "a\N{NO-BREAK SPACE}b c"),
        (9, random_text(9, 9)),
    ]
    return rows + [
        (None, "one"),
        (None, random_text(10, 9)),
        (11, random_text(11, 9)),
        (11, random_text(11, 9)),
    ]


def test_matches_brute_force(spark):
    actual = collect_sorted_tuples(
        find_near_duplicates(create_df(spark, make_edge_case_rows()))
    )
    expected = brute_force(make_edge_case_rows())
    assert sort_rows(
        (doc_id, value % 2**64, cluster_id) for doc_id, value, cluster_id in actual
    ) == sort_rows(expected)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10


def test_keeps_exactly_one_document_per_cluster(spark):
    docs_df = create_df(spark, make_edge_case_rows())
    deduped_df = drop_near_duplicates(docs_df)
    representatives = {
        row for row in brute_force(make_edge_case_rows()) if row[0] == row[2]
    }
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id") == sort_rows(
        (row[0],) for row in representatives
    )


@pytest.mark.parametrize(
    "distance, block_rows", [(1, 4096), (3, 4096), (3, 8), (4, 4096)]
)
def test_anchor_blocking_preserves_connected_components(
    spark, scattered, monkeypatch, distance, block_rows
):
    monkeypatch.setattr(simhash_dedup, "BLOCK_ROWS", block_rows)
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(300)]

    def flip_random_bits(centre):
        flipped_bits = rng.sample(range(64), distance + rng.randint(0, 1))
        return centre ^ sum(1 << bit for bit in flipped_bits)

    fingerprints = {
        value - 2**63
        for value in [*centres, *map(flip_random_bits, centres + centres[:1] * 150)]
    }
    nodes_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "node long"
    )
    components_df = connected_components(link_fingerprints(nodes_df, distance))
    assert dict(components_df.collect()) == find_component_roots(
        find_near_duplicate_pairs(fingerprints, distance)
    )


def test_long_chain_and_large_star_are_each_one_component(spark, scattered):
    chain = random.Random(0).sample(range(1000), 200)
    pairs = [*zip(chain, chain[1:]), *[(leaf, 1000) for leaf in range(1001, 1500)]]
    edges_df = create_small_dataframe(
        spark, [(max(pair), min(pair)) for pair in pairs], EDGE_SCHEMA
    )
    assert dict(connected_components(edges_df).collect()) == find_component_roots(pairs)


def test_skewed_bucket_is_split_into_small_tiles(spark):
    members_df = spark.range(3000).selectExpr(
        "id AS node", "if(id < 1000, -1, id) AS bucket"
    )
    tile_sizes = Counter(
        collect_sorted_tuples(
            split_into_tiles(members_df, ["bucket"], 100), "bucket", *TILE_KEY
        )
    )
    assert len(tile_sizes) == 2000 + 55 and max(tile_sizes.values()) < 260


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_shop):
    rows = collect_sorted_tuples(
        queries.table(spark, sample_shop, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{value:016x}", cluster_id)
        for doc_id, value, cluster_id in brute_force(rows)
    ]
    assert collect_sorted_tuples(
        queries.simhash_near_dedup(spark, sample_shop)
    ) == sort_rows(expected)
