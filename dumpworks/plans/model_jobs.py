"""Model jobs over the user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dumpworks.operators import models
from dumpworks.sources.tables import user_profiles


def reputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted reputation of every user from activity, completeness and age."""
    return models.reputation_model(user_profiles(spark, data_dir))


def activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity segment of every user (k-means on reputation, views, votes, tenure)."""
    return models.activity_clusters(user_profiles(spark, data_dir))
