"""Tests for line-level deduplication against a brute-force reference."""

import random

import pytest

from shelfcast.llm import queries
from shelfcast.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm.corpora import create_df, sort_rows, rank, runs, collect_sorted_tuples


def brute_force(rows, window=3):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: rank(row[0])):
        lines = [] if text is None else text.split("\n")
        removed = [False] * len(lines)
        for start in range(len(lines) - window + 1):
            key = tuple(lines[start : start + window])
            if key in seen and "".join(key).strip():
                removed[start : start + window] = [True] * window
            seen.add(key)
        deduped_text = text and "\n".join(
            line for line, is_removed in zip(lines, removed) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(lines),
            sum(removed),
            runs(removed),
            deduped_text,
        )
    return sort_rows(results[row] for row in rows)


def plain(result_df):
    return sort_rows(
        (*row[:3], list(map(tuple, row[3])), row[4]) for row in result_df.collect()
    )


@pytest.mark.parametrize("window", [1, 3])
def test_matches_brute_force(spark, scattered, window):
    rng = random.Random(window)
    lines = ["a", "b", "ab", "", " ", "é😀", "c\r"]
    rows = [
        (ix, "\n".join(rng.choices(lines, k=rng.randint(1, 12))))
        for ix in range(10, 90)
    ]
    long_text = "\n".join(str(ix % 60_000) for ix in range(100_000))
    rows += [
        (1, None),
        (2, ""),
        (3, "\n" * 9),
        (-4, long_text),
        (None, "a\nb\na\nb\nnew"),
        rows[0],
    ]
    assert plain(remove_repeated_lines(create_df(spark, rows), window)) == brute_force(
        rows, window
    )


def test_duplicate_doc_id_keeps_one_copy_of_shared_lines(spark):
    result_df = remove_repeated_lines(
        create_df(spark, [(1, "a\nb\nc\nd"), (1, "x\na\nb\nc")])
    )
    assert collect_sorted_tuples(result_df, "n_removed") == [(0,), (3,)]


def test_drop_preserves_schema_and_removes_only_emptied_documents(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc"), (3, "x\na\nb\nc\ny"), (4, None), (5, "")]
    docs_df = create_df(spark, rows)
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (1, "a\nb\nc"),
        (3, "x\ny"),
        (4, None),
        (5, ""),
    ]
    assert set(collect_sorted_tuples(deduped_df, "lines", "row")) == {
        ("own lines", "own row")
    }


def test_filtering_document_with_many_lines_does_not_hang(spark):
    docs_df = create_df(
        spark, [(1, "\n".join(str(ix % 50_000) for ix in range(100_000)))]
    )
    assert drop_repeated_lines(docs_df).first().text.count("\n") == 49_999
    assert remove_repeated_lines(docs_df).filter("n_removed = 50000").count() == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_shop):
    rows = collect_sorted_tuples(
        queries.table(spark, sample_shop, "documents"), "doc_id", "text"
    )
    assert plain(queries.line_dedup(spark, sample_shop)) == brute_force(rows)
