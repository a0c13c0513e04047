"""Tests for suffix sorting by prefix-free parsing and byte deduplication against brute force."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import queries, suffix_dedup
from shelfcast.llm.arrays import flatten_strings, concat_ranges
from shelfcast.llm.blocks import PartitionSizes
from shelfcast.llm.prefix_free import sort_suffixes
from shelfcast.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    create_df,
    sort_rows,
    make_overlapping_docs,
    random_text,
    rank,
    runs,
    collect_sorted_tuples,
)


def brute_force(rows, length=100):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        data = (text or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        yield doc_id, len(data), sum(removed), runs(removed), deduped_bytes


def run_dedup(spark, rows, **kwargs):
    result = remove_repeated_bytes(create_df(spark, rows), **kwargs).collect()
    return sort_rows(
        (*row[:3], list(map(tuple, row[3])), bytes(row[4])) for row in result
    )


@pytest.mark.parametrize("depth", [7, 40, 100])
def test_suffix_order_matches_naive_sort(depth):
    texts = [
        text[:2000]
        for _, text in make_overlapping_docs()
        if text and len(text) >= depth
    ]
    data, offsets = flatten_strings(pa.array(texts))
    starts = concat_ranges(offsets[:-1], np.diff(offsets) - depth + 1)
    suffixes, equals_previous = sort_suffixes(data, offsets, starts, depth)
    prefixes = [data[start : start + depth].tobytes() for start in suffixes]
    assert sorted(suffixes) == list(starts) and prefixes == sorted(prefixes)
    assert list(equals_previous) == [
        a == b for a, b in zip([None, *prefixes], prefixes)
    ]


@pytest.mark.parametrize(
    "length, sizes, common_phrase",
    [
        (100, PartitionSizes(), 4096),
        (100, PartitionSizes(900, 9000), 4),
        (30, PartitionSizes(5000, 50_000), 4096),
    ],
)
def test_matches_brute_force_regardless_of_partitioning(
    spark, scattered, monkeypatch, length, sizes, common_phrase
):
    monkeypatch.setattr(suffix_dedup, "COMMON_PHRASE", common_phrase)
    rows = (
        make_overlapping_docs(length + common_phrase) + [(50, random_text(50, 40))] * 3
    )
    actual = run_dedup(spark, rows, length=length, sizes=sizes)
    assert actual == sort_rows(brute_force(rows, length))


def test_duplicate_doc_id_keeps_one_copy_of_shared_bytes(spark):
    rows = [(1, "first " + random_text(1, 40)), (1, random_text(1, 40) + " second")]
    actual = run_dedup(spark, rows)
    assert actual == run_dedup(spark, rows[::-1])
    assert actual in [sort_rows(brute_force(rows)), sort_rows(brute_force(rows[::-1]))]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "short"), (4, "short")]])
def test_empty_corpus_or_texts_shorter_than_match_length(spark, rows):
    assert run_dedup(spark, rows) == sort_rows(brute_force(rows))


def test_query_hashes_deduplicated_bytes(spark, sample_shop):
    rows = collect_sorted_tuples(
        queries.table(spark, sample_shop, "documents"), "doc_id", "text"
    )
    expected = [
        (*row[:3], len(row[3]), sha256(row[4]).hexdigest()) for row in brute_force(rows)
    ]
    assert collect_sorted_tuples(
        queries.suffix_array_dedup(spark, sample_shop)
    ) == sort_rows(expected)
