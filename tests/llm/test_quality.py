"""Tests for the compression-based quality classifier, evaluated on held-out documents."""

import random
from pathlib import Path
from zlib import crc32

import pytest

from shelfcast.llm import queries
from shelfcast.llm.quality import drop_low_quality, score_quality, train_quality_model
from tests.llm.corpora import create_df, random_text, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed):
    """Generate deliberately garbled synthetic text as a low-quality example."""
    symbols = random.Random(seed).choices(["###", "$$$", " |"], k=80)
    return " ".join(
        word.upper() + symbol
        for word, symbol in zip(random_text(seed, 80).split(), symbols)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(ix, random_text(ix, 80) if ix % 4 else junk(ix)) for ix in range(400)]
    labels = [(ix, int(ix % 4 > 0)) for ix in range(400)]
    rows += [(400, None), (None, "no id"), rows[0]]
    labels += [(400, 1), (None, 1), (1, None), (2, 7), (0, 1), (999, 0), labels[3]]
    return train_quality_model(
        create_df(spark, rows), create_df(spark, labels, LABELS_SCHEMA), sample_rows=300
    )


def test_keeps_unseen_prose_and_drops_low_quality_text(spark, model):
    docs_df = create_df(
        spark,
        [(ix, random_text(ix, 80) if ix % 2 else junk(ix)) for ix in range(1000, 1100)],
    )
    assert collect_sorted_tuples(
        drop_low_quality(docs_df, model)
    ) == collect_sorted_tuples(docs_df.filter("doc_id % 2 = 1"))


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    mostly_garbled_text = " ".join([random_text(1, 20), *map(junk, range(2000, 2003))])
    rows = [(1, None), (2, ""), (3, random_text(3, 200_000)), (5, mostly_garbled_text)]
    rows += [(4, "x"), (4, "x"), (None, "x")]
    actual = collect_sorted_tuples(score_quality(create_df(spark, rows), model))
    scores = dict(actual)
    assert len(actual) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == scores[2] and scores[4] == scores[None] and scores[5] < 0.3
    assert scores[2] == model.good_share == pytest.approx(0.75, abs=0.1)
    assert score_quality(create_df(spark, []), model).collect() == []


def test_insufficient_labels_drop_no_documents(spark):
    docs_df = create_df(spark, [(ix, random_text(ix, 5)) for ix in range(6)])
    no_labels_model = train_quality_model(docs_df, create_df(spark, [], LABELS_SCHEMA))
    assert set(
        collect_sorted_tuples(score_quality(docs_df, no_labels_model), "score")
    ) == {(0.5,)}
    positive_only_model = train_quality_model(
        docs_df, create_df(spark, [(ix, 1) for ix in range(5)], LABELS_SCHEMA)
    )
    assert drop_low_quality(docs_df, positive_only_model).count() == 6


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_shop, tmp_path
):
    data_dir = Path(sample_shop).with_name("sf0.01")
    labels_df = queries.table(spark, str(data_dir), "labels")
    actual = collect_sorted_tuples(queries.quality_classifier(spark, str(data_dir)))
    assert all(
        held_out == (crc32(str(ix).encode()) % 5 == 0) for ix, held_out, _, _ in actual
    )
    assert all(predicted == (score >= 0.3) for _, _, score, predicted in actual)
    true_labels = dict(collect_sorted_tuples(labels_df, "doc_id", "quality"))
    held_out_predictions = {
        ix: predicted
        for ix, held_out, _, predicted in actual
        if held_out and ix in true_labels
    }
    is_correct = [
        true_labels[ix] == predicted for ix, predicted in held_out_predictions.items()
    ]
    assert sum(is_correct) >= 0.93 * len(is_correct)

    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).repartition(3).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert (
        collect_sorted_tuples(queries.quality_classifier(spark, str(tmp_path)))
        == actual
    )
