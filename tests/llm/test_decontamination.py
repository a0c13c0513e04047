"""Test window fingerprinting, indexing and exact verification against brute-force references."""

import random
import re
from collections import Counter
from itertools import product

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfcast.llm import decontamination, queries
from shelfcast.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from shelfcast.llm.window_simhash import FINGERPRINT_BITS, SHAPES, sliding_fingerprints
from shelfcast.session import create_small_dataframe
from tests.llm.corpora import create_df, random_text, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


def simhash(words):
    hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(FINGERPRINT_BITS)
    )


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return frozenset(zip(*[words[offset:] for offset in range(5)]))


def brute_force(rows, items):
    """Return each document's highest similarity to any benchmark item, if it is at least 0.8."""
    item_shingles = {shingles(text) for _, text in items} - {frozenset()}
    shingle_counts = Counter(shingle for item in item_shingles for shingle in item)

    def sum_weights(shingle_set):
        return sum(1 / shingle_counts[shingle] for shingle in shingle_set)

    doc_shingles = {doc_id: shingles(text) for doc_id, text in rows}
    best_scores = {
        key: max(
            sum_weights(item & doc_shingles[key]) / sum_weights(item)
            for item in item_shingles
        )
        for key in doc_shingles
    }
    return {
        doc_id: similarity
        for doc_id, similarity in best_scores.items()
        if similarity >= 0.8
    }


def collect_similarities(result_df):
    return dict(
        collect_sorted_tuples(result_df.filter("contaminated"), "doc_id", "similarity")
    )


@pytest.mark.parametrize("shapes", [SHAPES[:11], SHAPES[9:14], SHAPES[-3:]])
def test_window_fingerprints_match_reference_simhash(spark, shapes):
    texts = [random_text(1, 203).split(), ["same"] * 170, ["one"], []]
    words_df = create_small_dataframe(
        spark, list(enumerate(texts)), "ix int, words array<string>"
    )
    result_df = sliding_fingerprints(words_df, shapes).select(
        "ix", "shape.*", "at", "fingerprint"
    )
    assert set(collect_sorted_tuples(result_df)) == {
        (ix, level, cells, start, simhash(words[start : start + (cells << level)]))
        for ix, words in enumerate(texts)
        for level, cells in shapes
        for start in range(0, len(words) - (cells << level) + 1, 1 << level)
    }


def test_fingerprints_within_hamming_radius_share_a_block_key(spark):
    rng = random.Random(0)
    radius = MatchConfig().radius
    rows = []
    for pair_id in range(500):
        fingerprint = rng.getrandbits(FINGERPRINT_BITS)
        flip_mask = sum(1 << b for b in rng.sample(range(FINGERPRINT_BITS), radius))
        rows += [(pair_id, fingerprint), (pair_id, fingerprint ^ flip_mask)]
    fingerprints_df = create_small_dataframe(spark, rows, "pair int, fingerprint long")
    with_shape_df = fingerprints_df.withColumn(
        "shape", F.expr("named_struct('level', 1, 'cells', 3)")
    )
    keys_df = with_shape_df.select(
        "pair", F.explode(decontamination._block_keys(radius))
    )
    assert {
        pair_id
        for (pair_id, _), n in Counter(collect_sorted_tuples(keys_df)).items()
        if n > 1
    } == set(range(500))


@pytest.mark.parametrize("characters_per_batch", [2_000_000, 2500])
def test_finds_copies_of_any_length_at_any_offset(
    spark, monkeypatch, characters_per_batch
):
    monkeypatch.setattr(decontamination, "CHARACTERS_PER_BATCH", characters_per_batch)
    rng = random.Random(1)
    items = [
        (size, random_text(size, size))
        for size in (5, 6, 9, 14, 22, 29, 38, 59, 120, 400)
    ]
    rows = [
        (-1, None),
        (-2, ""),
        (-3, random_text(-3, 50_000) + " " + items[3][1]),
        (-4, items[0][1]),
    ]
    for doc_id in range(300):
        words = items[doc_id % 10][1].split()
        for _ in range(doc_id // 100):
            position = rng.randrange(2, len(words) - 1)
            words[position : position + rng.randint(0, 1)] = ["edited"]
        passage = rng.choice([" ", ",\n"]).join(words).upper()
        prefix = random_text(doc_id + 500, doc_id % 37)
        suffix = random_text(0, doc_id % 3)
        rows.append((doc_id, f"{prefix} {passage}. {suffix}"))
    items += [
        (None, None),
        (1, ""),
        (2, "too short"),
        items[4],
        (99, items[4][1].upper()),
    ]
    result_df = find_contamination(
        create_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
    )
    expected = brute_force(rows, items)
    assert 150 < len(expected) < 250
    assert collect_similarities(result_df) == pytest.approx(expected)


def ordered_simhash(words):
    hashes = [
        xxhash.xxh64_intdigest(word.encode(), 42) % 2**FINGERPRINT_BITS
        for word in words
    ]
    rotated = [
        h << 4 * position | h >> FINGERPRINT_BITS - 4 * position
        for position, h in enumerate(hashes)
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in rotated) > len(rotated)) << bit
        for bit in range(FINGERPRINT_BITS)
    )


def test_verifies_only_passages_within_hamming_radius(spark, monkeypatch):
    # The item and its edited copies are synthetic test data.
    item = "which planet has most moons".split()
    copies = [
        item,
        item[::-1],
        *[[*item[:4], f"ring{number}"] for number in range(4000)],
    ]
    distances = [
        (ordered_simhash(copy) ^ ordered_simhash(item)).bit_count() for copy in copies
    ]
    docs_df = create_df(
        spark, [(doc_id, " ".join(copy)) for doc_id, copy in enumerate(copies)]
    )
    candidates = []
    original_verify = decontamination._verified

    def record_and_verify(passages_df, *args):
        candidates.append(sorted(row.passage for row in passages_df.collect()))
        return original_verify(passages_df, *args)

    monkeypatch.setattr(decontamination, "_verified", record_and_verify)
    for radius in (0, 4, 7):
        find_contamination(
            docs_df,
            create_df(spark, [(1, " ".join(item))], ITEMS_SCHEMA),
            MatchConfig(radius),
        )
        assert candidates[-1] == sorted(
            c for c, distance in zip(copies, distances) if distance <= radius
        )
    assert (
        0 < len(candidates[0]) < len(candidates[1]) < len(candidates[2])
        and item[::-1] not in candidates[2]
    )


def make_docs_at_all_offsets(copies):
    texts = [
        f"{random_text(-1, offset)} {' '.join(copy)} end"
        for copy in copies
        for offset in range(16)
    ]
    return list(enumerate(texts))


def test_finds_trimmed_and_edited_copies_at_every_alignment(spark):
    items = [(size, random_text(size, size)) for size in (*range(9, 31), 38, 59, 120)]
    copies = []
    # The edits to these copies are synthetic.
    for size, text in items:
        words, midpoint = text.split(), size // 2
        for head, tail in product(range(4), repeat=2):
            trimmed = words[head : size - tail]
            copies += [trimmed, ["edited"] * head + trimmed + ["edited"] * tail]
        copies += [
            words[: midpoint + num_repeated] + words[midpoint:]
            for num_repeated in range(1, 5)
        ]
        copies.append(words[midpoint:] + words[:midpoint])
    rows = make_docs_at_all_offsets(copies)
    actual = collect_similarities(
        find_contamination(
            create_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
        )
    )
    expected = brute_force(rows, items)
    assert 0 < len(actual) == len(expected) < len(rows)
    assert actual == pytest.approx(expected)


def test_finds_question_with_truncated_shared_prompt(spark):
    items = [(ix, f"{random_text(0, 60)} {random_text(ix, 10)}") for ix in range(1, 41)]
    rows = make_docs_at_all_offsets(
        [items[6][1].split()[-num_words:] for num_words in range(10, 20)]
    )
    actual = collect_similarities(
        find_contamination(
            create_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
        )
    )
    expected = brute_force(rows, items)
    assert len(actual) == len(expected) and 0 < len(expected) < len(rows)
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("shingle_words", [3, 5, 13])
def test_finds_all_excerpts_at_similarity_threshold(spark, shingle_words):
    item = random_text(2, 14 + shingle_words)
    rows = make_docs_at_all_offsets(
        [item.split()[start : start + 11 + shingle_words] for start in range(4)]
    )
    docs_df = create_df(spark, rows)
    benchmark_df = create_df(spark, [(1, item)], ITEMS_SCHEMA)
    result_df = find_contamination(
        docs_df, benchmark_df, MatchConfig(shingle_words=shingle_words)
    )
    assert collect_similarities(result_df) == {doc_id: 12 / 15 for doc_id, _ in rows}


def test_shared_prompt_alone_is_not_contamination(spark):
    prompt = random_text(0, 60)
    items = [(ix, f"{prompt} {random_text(ix, 10)}") for ix in range(1, 21)]
    rows = [
        (1, f"{prompt} {random_text(99, 10)}"),
        (None, items[6][1] + " " + items[2][1]),
    ] * 2
    docs_df = create_df(spark, rows)
    benchmark_df = create_df(spark, items, ITEMS_SCHEMA)
    clean = (1, False, 0, 0.0, None)
    contaminated = (None, True, 2, 1.0, 3)
    assert collect_sorted_tuples(find_contamination(docs_df, benchmark_df)) == [
        clean,
        clean,
        contaminated,
        contaminated,
    ]
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_tuples(docs_df.filter("doc_id = 1"))


def test_empty_tables(spark):
    rows = [(1, random_text(1, 20))]
    assert (
        find_contamination(
            create_df(spark, []), create_df(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    unmatched_df = find_contamination(
        create_df(spark, rows), create_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted_tuples(unmatched_df) == [(1, False, 0, 0.0, None)]


def test_query_matches_brute_force(spark, sample_shop):
    rows = collect_sorted_tuples(
        queries.table(spark, sample_shop, "documents"), "doc_id", "text"
    )
    expected = brute_force(
        rows, collect_sorted_tuples(queries.table(spark, sample_shop, "benchmark"))
    )
    actual = collect_similarities(queries.benchmark_decontamination(spark, sample_shop))
    assert expected and actual == pytest.approx(expected)
