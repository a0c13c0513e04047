"""Tests for supplied, stored and external models."""

import json
import struct
import sys
import zlib
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from shelfcast.errors import ModelError
from shelfcast.jobs.loading import load_model
from shelfcast.models import ensemble
from shelfcast.operators.features import MODEL_INPUTS
from shelfcast.plans import accuracy
from shelfcast.plans.shop import Shop
from shelfcast.session import create_small_dataframe
from shelfcast.streaming.requests import follow_requests
from tests.shops import LAST_DAY, at, write_shop

LEAF = {"leaf_value": 1.0}
SPLIT = {"feature_ix": 0, "threshold": 0.0, "left_ix": 1, "right_ix": 2}


def write_shop_with_tree(
    data_dir, nodes: list[dict] | None, feature_cols=("lag_1",)
) -> str:
    model_row = (1, at(LAST_DAY), list(feature_cols), 9.0, None)
    tree_rows = [] if nodes is None else [(1, 1, nodes)]
    return write_shop(
        data_dir, {"supplied_models": [model_row], "model_trees": tree_rows}
    )


@pytest.mark.parametrize(
    ("nodes", "inputs", "complaint"),
    [
        (None, ["lag_1"], "no trees"),
        ([LEAF], ["weather"], "features that don't exist"),
        ([SPLIT | {"feature_ix": 1}, LEAF, LEAF], ["lag_1"], "input beyond"),
        ([SPLIT, LEAF, {}], ["lag_1"], "neither a leaf nor a split"),
        ([{"leaf_value": float("nan")}], ["lag_1"], "not finite"),
        ([SPLIT, LEAF], ["lag_1"], "don't form a tree"),
        ([SPLIT, SPLIT, LEAF], ["lag_1"], "don't form a tree"),
    ],
)
def test_rejects_invalid_model_with_reason(spark, tmp_path, nodes, inputs, complaint):
    with pytest.raises(ModelError, match=complaint):
        load_model(spark, write_shop_with_tree(tmp_path, nodes, inputs))


def test_rejects_model_exceeding_max_nodes(spark, odd_shop, monkeypatch):
    monkeypatch.setattr(ensemble, "MAX_NODES", 10)
    with pytest.raises(ModelError, match="at most 10"):
        load_model(spark, odd_shop)


def test_sql_and_array_tree_scoring_match(spark, any_shop, monkeypatch):
    model = load_model(spark, any_shop)
    matrix_df = Shop(spark, any_shop).matrix().orderBy("sku", "date")
    sql_scores = model.score(matrix_df).collect()
    monkeypatch.setattr(ensemble, "MAX_SQL_TREES", 0)
    assert model.score(matrix_df).collect() == sql_scores


def test_deep_tree_branches_left_at_or_below_threshold(spark, tmp_path):
    nodes = []
    for level in range(1500):
        children = {"left_ix": 2 * level + 1, "right_ix": 2 * level + 2}
        nodes += [
            SPLIT | children | {"threshold": float(level)},
            {"leaf_value": float(level)},
        ]
    model = load_model(
        spark, write_shop_with_tree(tmp_path, [*nodes, {"leaf_value": -1.0}])
    )
    features_df = create_small_dataframe(
        spark, [(None,), (7.0,), (7.5,), (1499.0,), (1e9,)], "lag_1 double"
    )
    assert [row.predicted_sales for row in model.predict(features_df).collect()] == [
        0,
        7,
        8,
        1499,
        0,
    ]


# The next three helpers each save the same dummy regressor: 2 * discount - lag_7 / 2.


def save_pickle(spark, model_dir) -> str:
    class Regressor:
        def predict(self, inputs):
            assert list(inputs) == ["lag_7", "discount"]
            return inputs.to_numpy() @ [-0.5, 2.0]

    (model_dir / "own.pkl").write_bytes(cloudpickle.dumps(Regressor()))
    return f"{model_dir}/own.pkl"


def save_onnx(spark, model_dir) -> str:
    pytest.importorskip("onnxruntime")

    def encode_proto(*fields: tuple[int, int | bytes]) -> bytes:
        """Encode a protobuf message. Supports only small integers and short byte strings."""
        return b"".join(
            (
                bytes([tag << 3, v])
                if isinstance(v, int)
                else bytes([tag << 3 | 2, len(v)]) + v
            )
            for tag, v in fields
        )

    float_tensor_type = encode_proto((1, encode_proto((1, 1))))
    graph = encode_proto(
        (1, encode_proto((1, b"X"), (1, b"W"), (2, b"Y"), (4, b"MatMul"))),
        (2, b"linear"),
        (
            5,
            encode_proto(
                (1, 2), (1, 1), (2, 1), (8, b"W"), (9, struct.pack("<2f", -0.5, 2.0))
            ),
        ),
        (11, encode_proto((1, b"X"), (2, float_tensor_type))),
        (12, encode_proto((1, b"Y"), (2, float_tensor_type))),
    )
    (model_dir / "own.onnx").write_bytes(
        encode_proto((1, 8), (7, graph), (8, encode_proto((2, 13))))
    )
    return f"{model_dir}/own.onnx"


def save_spark_ml(spark, model_dir) -> str:
    exact_fit_rows = [(0, 0, 0), (2, 0, -1), (0, 1, 2), (4, 2, 2)]
    train_df = create_small_dataframe(spark, exact_fit_rows, "a int, b int, y int")
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(train_df)
    LinearRegression(labelCol="y").fit(assembled_df).save(f"{model_dir}/own")
    return f"{model_dir}/own"


def test_regressor_without_metadata_uses_default_feature_cols(spark, tmp_path):
    regressor = SimpleNamespace(predict=lambda inputs: inputs["lag_7"])
    (tmp_path / "own.pkl").write_bytes(cloudpickle.dumps(regressor))
    assert load_model(spark, f"{tmp_path}/own.pkl").feature_cols == MODEL_INPUTS


def test_health_check_reports_first_failure_reason_per_model_file(spark, tmp_path):
    model_bytes = Path(save_onnx(spark, tmp_path)).read_bytes()

    def make_metadata(columns='["lag_7", "discount"]', mape="9", extra_fields=""):
        return f'{{{extra_fields}"feature_cols": {columns}, "test_mape": {mape}}}'

    bad_metadata = [
        "",
        "[]",
        "[" * 100_000,
        make_metadata() + "x",
        make_metadata().upper(),
        '{"test_mape": 1}',
    ]
    bad_metadata += [
        make_metadata(mape=text) for text in ("NaN", '"9"', "true", "null", "1e999")
    ]
    bad_metadata += [
        make_metadata(columns=text) for text in ("[]", '"lag_7"', "[null]", '["x", 1]')
    ]
    cases = [
        (
            model_bytes,
            make_metadata(extra_fields='"test_mape": "overruled", "other": [], '),
            None,
        ),
        *[(content, None, "no_model") for content in (None, b"")],
        (model_bytes, None, "no_metadata"),
        *[(b"x", text, "bad_metadata") for text in bad_metadata],
        (b"x", make_metadata('["Lag_7"]'), "bad_features"),
        (model_bytes[:-9], make_metadata(), "bad_model"),
        (model_bytes, make_metadata('["lag_7"]'), "bad_model"),
    ]
    files = [(file_id, *case[:2]) for file_id, case in enumerate(cases)]
    report_df = accuracy.model_health_check(
        spark, write_shop(tmp_path, {"model_files": files})
    )
    expected_errors = [
        (ix, "error", case[2], None, None, None) for ix, case in enumerate(cases) if ix
    ]
    assert sorted(report_df.collect()) == [
        (0, "ok", None, ["lag_7", "discount"], 9.0, 0.0),
        *expected_errors,
    ]
