"""Card-payment risk analytics on Spark.

The package validates, profiles and cleans transaction tables and topic
records; builds calendar, rolling and per-entity features; trains, explains
and evaluates a four-member fraud ensemble; scores transactions in batch and
with Structured Streaming; and tracks data quality, drift, analyst feedback
and alerts.  Every job is a chain of DataFrame transformations or
``pyspark.ml`` stages; Python runs inside tasks only where a built-in
expression cannot state the computation (isolation trees, keyed folds,
nearest neighbours).

Sub-packages:

* ``sources``   -- table, topic and file readers and writers
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- scheduled jobs composed from the operators
* ``streaming`` -- Structured Streaming jobs
"""

__all__ = ["session"]
