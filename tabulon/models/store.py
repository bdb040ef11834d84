"""A register of saved models, found by a fingerprint of the data they were trained on."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.session import shared_dir


def data_fingerprint(df: DataFrame, *settings: object) -> str:
    """A digest of the columns, the rows in any order, and further ``settings``, from one scan."""
    mixed = F.xxhash64(*df.columns)
    sums = df.agg(F.count(F.lit(1)), F.sum(mixed.cast("decimal(38,0)")),
                  F.sum(F.xxhash64(mixed, *df.columns).cast("decimal(38,0)"))).first()
    return sha256(repr((df.schema.simpleString(), *sums, *settings)).encode()).hexdigest()


def _register(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/models/{name}"


def register_model(spark: SparkSession, name: str, fingerprint: str, path: str) -> None:
    """Note that the model ``name`` trained on the data of ``fingerprint`` lies at ``path``."""
    spark.createDataFrame([(fingerprint, path)], "fingerprint string, path string").coalesce(1) \
        .write.mode("append").parquet(_register(spark, name))


def saved_model(spark: SparkSession, name: str, fingerprint: str, train: Callable[[], str]) -> str:
    """The path of the model ``name`` for the data of ``fingerprint``.

    ``train`` saves a new model and returns its path; it is called only if none is registered.
    """
    try:
        known = spark.read.schema("fingerprint string, path string").parquet(_register(spark, name)) \
            .where(F.col("fingerprint") == fingerprint).agg(F.max("path")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = None
    if known is None:
        known = train()
        register_model(spark, name, fingerprint, known)
    return known
