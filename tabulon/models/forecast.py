"""Multi-step forecasting from fixed-length windows of past values.

One linear least-squares model per horizon maps the lookback values (oldest
first) to that horizon's value, minimising squared error. Each fit is a single
distributed pass (the normal equations are accumulated on executors), so the
cost grows linearly with the number of windows.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MultiStepForecaster:
    """Fit one regressor per horizon on ``inputs`` -> ``targets[h]``.

    Without any window to fit on, the last input is the forecast for every horizon.
    """

    def __init__(self, horizon: int = 6, reg_param: float = 0.0):
        self.horizon = horizon
        self.reg_param = reg_param
        self.models: list[LinearRegressionModel] = []

    def fit(self, windows: DataFrame, inputs_col: str = "inputs",
            targets_col: str = "targets") -> "MultiStepForecaster":
        data = windows.select(array_to_vector(inputs_col).alias("features"),
                              *[F.col(targets_col)[h].alias(f"y{h}") for h in range(self.horizon)])
        data = data.persist()
        try:
            self.models = [] if data.isEmpty() else [
                LinearRegression(featuresCol="features", labelCol=f"y{h}", regParam=self.reg_param,
                                 solver="normal", standardization=False,
                                 predictionCol=f"__p{h}").fit(data)
                for h in range(self.horizon)]
        finally:
            data.unpersist()
        return self

    def predict(self, windows: DataFrame, inputs_col: str = "inputs",
                out_col: str = "predicted") -> DataFrame:
        """Add ``out_col``: the forecast for every horizon, as one array."""
        if not self.models:
            return windows.withColumn(out_col, persistence_forecast(inputs_col, self.horizon))
        scored = windows.withColumn("features", array_to_vector(inputs_col))
        for m in self.models:
            scored = m.transform(scored)
        preds = F.array(*[F.col(f"__p{h}") for h in range(self.horizon)])
        return scored.withColumn(out_col, preds).drop("features", *[f"__p{h}" for h in range(self.horizon)])

    def save(self, path: str) -> None:
        for h, m in enumerate(self.models):
            m.write().overwrite().save(f"{path}/horizon_{h + 1}")

    @classmethod
    def load(cls, path: str, horizon: int = 6) -> "MultiStepForecaster":
        out = cls(horizon)
        out.models = [LinearRegressionModel.load(f"{path}/horizon_{h + 1}") for h in range(horizon)]
        return out


def persistence_forecast(inputs_col: str = "inputs", horizon: int = 6):
    """The naive forecast: the last input repeated for every horizon."""
    return F.array_repeat(F.element_at(F.col(inputs_col), -1), horizon)
