"""Passenger feature derivation as a stateless, savable ML stage.

It adds title (collapsed), deck, family size, travelling alone and fare per
person, so a pipeline can derive them inside each cross-validation fold or at
scoring time exactly as in training. ``fit`` learns nothing.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tabulon.plans.passengers.prepare import with_features


class PassengerFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_features(dataset)
