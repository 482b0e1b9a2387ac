"""Serving connection read from session settings (``spark.tripflow.serving.*``)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tripflow.config import ServingConfig

PREFIX = "spark.tripflow.serving."


def serving_from_conf(spark: SparkSession) -> ServingConfig:
    """The serving connection configured on the session; disabled when no URL is set.

    ``writers`` connections write at once, in batches of ``batchSize`` rows.
    """
    def get(key):
        return spark.conf.get(PREFIX + key, None) or None

    sizes = {field: int(get(key)) for field, key in (("num_partitions", "writers"), ("batch_size", "batchSize")) if get(key)}
    return ServingConfig(url=get("url"), user=get("user"), password=get("password"), driver=get("driver"), **sizes)
