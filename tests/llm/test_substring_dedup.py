"""Tests for word n-gram deduplication and its count-min sketch prefilter against brute force."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from shelfcast.llm import count_min, queries
from shelfcast.llm.arrays import mix_hash64
from shelfcast.llm.blocks import PartitionSizes, map_blocks, store_blocks
from shelfcast.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import (
    create_df,
    sort_rows,
    make_overlapping_docs,
    random_text,
    rank,
    runs,
    collect_sorted_tuples,
)


def brute_force(rows, window=13):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_rank_by_ngram = {}
    for doc_id, words in sorted(tokenized, key=lambda row: rank(row[0])):
        removed = [False] * len(words)
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if first_rank_by_ngram.setdefault(ngram, rank(doc_id)) < rank(doc_id):
                removed[start : start + window] = [True] * window
        deduped_bytes = b" ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        yield doc_id, len(words), sum(removed), runs(removed), deduped_bytes.decode()


def run_dedup(spark, rows, **kwargs):
    result = remove_repeated_substrings(create_df(spark, rows), **kwargs).collect()
    return sort_rows((*row[:3], list(map(tuple, row[3])), row[4]) for row in result)


@pytest.mark.parametrize(
    "window, sizes",
    [
        (13, PartitionSizes()),
        (13, PartitionSizes(900, 9000)),
        (2, PartitionSizes(5000)),
    ],
)
def test_matches_brute_force_regardless_of_partitioning(
    spark, scattered, window, sizes
):
    rows = make_overlapping_docs()
    rows += [(50, random_text(50, 20))] * 2 + [
        (50, random_text(50, 30)),
        (None, random_text(13, 40)),
    ]
    actual = run_dedup(spark, rows, window=window, sizes=sizes)
    assert actual == sort_rows(brute_force(rows, window))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " "), (3, "too short"), (4, "too short")]]
)
def test_empty_corpus_or_texts_shorter_than_window(spark, rows):
    assert run_dedup(spark, rows) == sort_rows(brute_force(rows))


def test_sketch_never_underestimates_and_has_low_false_positive_rate(spark):
    keys = np.random.default_rng(0).integers(0, 100_000, (50, 400))
    rows = [(ix, " ".join(map(str, row)) + " ") for ix, row in enumerate(keys)]
    blocks, n_shards = store_blocks(
        create_df(spark, rows), PartitionSizes(9000, 30_000)
    )

    def parse_keys(block):
        return np.array(block.data.tobytes().split(), np.uint64)

    def read_estimates(block):
        counts = count_min.estimates(block, mix_hash64(parse_keys(block)), n_shards, 3)
        return {"key": parse_keys(block).astype(int), "estimate": counts.astype(int)}

    sketched_blocks = count_min.with_count_estimates(
        blocks, n_shards, lambda block: mix_hash64(parse_keys(block)), 3
    )
    actual = map_blocks(
        sketched_blocks, read_estimates, "key long, estimate long"
    ).collect()
    true_counts = Counter(keys.ravel().tolist())
    assert n_shards > 1 and len(actual) == keys.size
    assert all(estimate >= min(true_counts[key], 3) for key, estimate in actual)
    assert (
        np.mean([estimate > 1 for key, estimate in actual if true_counts[key] == 1])
        < 0.03
    )


def test_query_hashes_deduplicated_text(spark, sample_shop):
    rows = collect_sorted_tuples(
        queries.table(spark, sample_shop, "documents"), "doc_id", "text"
    )
    expected = [
        (*row[:3], sha256(row[4].encode()).hexdigest()) for row in brute_force(rows)
    ]
    assert collect_sorted_tuples(
        queries.substring_dedup(spark, sample_shop)
    ) == sort_rows(expected)
