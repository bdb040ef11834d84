"""Standard scaling with the population standard deviation, as a savable ML stage.

Spark's ``StandardScaler`` divides by the sample standard deviation and does not
centre by default; this stage centres and divides by the population value, a
constant input gives 0, and a missing value stays missing.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _ScalerParams(HasInputCol, HasOutputCol):
    pass


class PopulationScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    mean = Param(Params._dummy(), "mean", "fitted mean", typeConverter=TypeConverters.toFloat)
    std = Param(Params._dummy(), "std", "fitted population std", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, mean=0.0, std=0.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        x = F.col(self.getInputCol()).cast("double")
        mean, std = self.getOrDefault(self.mean), self.getOrDefault(self.std)
        z = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
            F.lit(0.0) if std == 0 else (x - F.lit(mean)) / F.lit(std))
        return dataset.withColumn(self.getOutputCol(), z)


class PopulationScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        c = self.getInputCol()
        row = dataset.agg(F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double"))).first()
        return PopulationScalerModel(inputCol=c, outputCol=self.getOutputCol(),
                                     mean=float(row[0] or 0.0), std=float(row[1] or 0.0))
