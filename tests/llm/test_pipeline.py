"""End-to-end tests for the corpus pipeline, plus checks on physical query plans."""

import re
from functools import partial

import pytest

import corpus_pipeline
from shelfcast.llm import queries
from shelfcast.llm.sentence_pieces import decode
from shelfcast.session import materialize_as_parquet
from tests.llm.corpora import create_df, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, n_chars long"


def run_stages(spark, docs_df, data_dir, first=0):
    results = {}
    for name, stage in corpus_pipeline.STAGES[first:]:
        results[name] = docs_df = materialize_as_parquet(
            stage(spark, docs_df, data_dir)
        )
    return results


def test_each_stage_removes_only_targeted_documents(spark, sample_shop):
    read_table = partial(queries.table, spark, sample_shop)
    benchmark_items = [
        text for (text,) in collect_sorted_tuples(read_table("benchmark"), "text")
    ]
    high_quality_rows = collect_sorted_tuples(
        read_table("documents")
        .join(read_table("labels"), "doc_id")
        .where("quality = 1"),
        "text",
    )
    clean_text = "\n".join(
        text
        for (text,) in high_quality_rows
        if not any(item in text for item in benchmark_items)
    )
    lines = list(
        dict.fromkeys(line for line in clean_text.split("\n") if len(line) > 300)
    )
    single_line = " ".join(lines[20:40])
    texts = {
        1: "\n".join(lines[:5]),
        2: "\n".join(lines[:5]),
        3: "\n".join([lines[5], *lines[1:4], lines[6]]),
        4: single_line,
        5: single_line + " the",
        6: f"{lines[7]} {benchmark_items[0]} {lines[8]}",
        # Deliberately garbled for the test.
        7: "### ".join(lines[9].split()) + "$$$ ".join(lines[10].split()),
        None: lines[11],
    }
    rows = [(doc_id, text, None, len(text)) for doc_id, text in texts.items()]
    docs_df = create_df(spark, rows + rows[:1], DOCUMENTS_SCHEMA)

    *filtered_dfs, encoded_df = run_stages(spark, docs_df, sample_shop).values()
    dropped_ids = [
        set(texts) - {doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")}
        for df in filtered_dfs
    ]
    assert dropped_ids == [{7}, {7, 2}, {7, 2, 5}, {7, 2, 5, 6}]
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    assert filtered_dfs[-1].where("n_chars != length(text)").isEmpty()
    expected = [
        (1, texts[1]),
        (3, f"{lines[5]}\n{lines[6]}"),
        (4, single_line),
        (None, lines[11]),
    ]
    assert (
        collect_sorted_tuples(decode(encoded_df, queries.load_piece_vocabulary(spark)))
        == expected
    )


def test_empty_input_returns_no_rows(spark, sample_shop):
    *_, encoded_df = run_stages(
        spark, create_df(spark, [], DOCUMENTS_SCHEMA), sample_shop
    ).values()
    assert encoded_df.collect() == []


def test_null_and_empty_texts_are_filtered_consistently_and_deduplicated(
    spark, sample_shop
):
    docs_df = create_df(
        spark, [(1, None, None, None), (2, "", "en", 0), (None,) * 4], DOCUMENTS_SCHEMA
    )
    assert corpus_pipeline.filter_by_quality(spark, docs_df, sample_shop).count() in (
        0,
        3,
    )
    *_, encoded_df = run_stages(spark, docs_df, sample_shop, first=1).values()
    assert collect_sorted_tuples(encoded_df) == [(1, None, 0, True)]


def test_run_encodes_most_documents_losslessly(spark, sample_shop):
    encoded_df = corpus_pipeline.run(spark, sample_shop)
    retention_rate = (
        encoded_df.count() / queries.table(spark, sample_shop, "documents").count()
    )
    assert 0.6 < retention_rate < 0.9 and encoded_df.where("NOT lossless").isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_decontamination,
        queries.line_dedup,
        queries.personal_data,
        queries.license_scan,
    ],
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_shop, query, capsys
):
    query(spark, sample_shop).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
