"""tabulon: Spark-native analytics for tabular, spatial and time-series feeds.

The library is organised by concern:

* ``sources``   -- table readers with declared schemas, CSV scan and sink.
* ``functions`` -- column expressions (rounding, parsing, feature derivation).
* ``operators`` -- DataFrame-to-DataFrame building blocks (ordering, quantiles,
  profiling, imputation, encoding, statistics, clustering, metrics).
* ``models``    -- ``pyspark.ml`` estimators and model helpers.
* ``plans``     -- the analysis jobs for the passenger, air-quality and traffic
  domains, each a function of ``(spark, base_dir)`` returning a DataFrame.
* ``streaming`` -- Structured Streaming versions of the feed-cleaning jobs.
"""

__version__ = "0.1.0"
