"""Abstract base class for demand models."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import ModelError
from shelfcast.functions.demand import clip_at_zero
from shelfcast.operators.features import MODEL_INPUTS


class Model(ABC):
    """A regressor over the ordered `feature_cols`, with `metadata` such as its `test_mape`."""

    def __init__(self, feature_cols: Sequence[str], metadata: dict | None = None):
        unknown_cols = [name for name in feature_cols if name not in MODEL_INPUTS]
        if unknown_cols:
            raise ModelError(
                f"The model asks for features that don't exist: {unknown_cols}"
            )
        self.feature_cols = list(feature_cols)
        self.metadata = {**(metadata or {}), "feature_cols": self.feature_cols}

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Add the model's raw output for its `inputs` as `predicted_sales`."""

    def inputs(self) -> dict[str, Column]:
        """Map temporary column names to the features as doubles, in model order. Nulls become 0."""
        return {
            f"_input_{i}": F.expr(f"coalesce(CAST({name} AS DOUBLE), 0D)")
            for i, name in enumerate(self.feature_cols)
        }

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_sales`, with negative predictions clipped to zero."""
        scored_df = self.score(df)
        return scored_df.withColumn(
            "predicted_sales", clip_at_zero(F.col("predicted_sales"))
        )

    def stated_mape(self) -> Column:
        """Return `test_mape` from the metadata as a literal column, or null if it is missing."""
        return F.lit(self.metadata.get("test_mape")).cast("double")
