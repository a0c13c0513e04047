"""Health checks for a table of ONNX model files and their metadata."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.errors import ModelError
from shelfcast.models.foreign import OnnxModel, parse_metadata

_REPORT_SCHEMA = (
    "file_id bigint, status string, reason string, feature_cols array<string>, "
    "model_mape double, probe_score double"
)


def check_model_files(model_files: DataFrame) -> DataFrame:
    """Load each `model` in the task that reads it and smoke-test it on one row of float32 zeros.

    `status` is 'ok', or 'error' with the first applicable `reason`: 'no_model', 'no_metadata',
    'bad_metadata', 'bad_features' or 'bad_model'. The remaining result columns are null on error.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_REPORT_SCHEMA))

    def check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                {
                    "file_id": file_id.as_py(),
                    **_check_model(model.as_py(), metadata.as_py()),
                }
                for file_id, model, metadata in zip(*batch.columns)
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return model_files.select("file_id", "model", "metadata").mapInArrow(
        check_batches, _REPORT_SCHEMA
    )


class _SinglePrecisionModel(OnnxModel):
    def precision(self, declared_type: str) -> str:
        return "float32"


def _check_model(model_bytes: bytes | None, metadata_text: str | None) -> dict:
    if not model_bytes or metadata_text is None:
        return {
            "status": "error",
            "reason": "no_metadata" if model_bytes else "no_model",
        }
    try:
        failure_reason = "bad_metadata"
        metadata = parse_metadata(metadata_text)
        if not {"feature_cols", "test_mape"} <= metadata.keys():
            raise ModelError("No default stands in for missing metadata")
        failure_reason = "bad_features"
        model = _SinglePrecisionModel(model_bytes, metadata)
        failure_reason = "bad_model"
        score = model.probe()
    except ModelError:
        return {"status": "error", "reason": failure_reason}
    return {
        "status": "ok",
        "feature_cols": model.feature_cols,
        "model_mape": metadata["test_mape"],
        "probe_score": score,
    }
