"""Models over user profiles, trained and applied with Spark MLlib.

Both work on one row per user (the current version of each (site, Id)) and
on numeric features built with built-in expressions: activity counters on a
log scale, which profile fields are filled, and account age. Training and
scoring are distributed MLlib jobs; nothing is collected to the driver except
model coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpworks.functions.dates import lenient_date
from dumpworks.functions.text import has_text
from dumpworks.operators.profiles import latest_user_versions

ACTIVITY = ["log_views", "log_up_votes", "log_down_votes"]
COMPLETENESS = ["has_location", "has_website", "has_about_me", "has_age", "has_image", "log_about_me_length"]
AGE = ["tenure_days", "account_age_days"]
FEATURES = ACTIVITY + COMPLETENESS + AGE

TRAIN_SHARE = 8
"""Out of 10 hash buckets of (site, Id), how many are used for training."""


def _log1p(c: str):
    return F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast("double"))


def user_features(users: DataFrame) -> DataFrame:
    """One row per (site, Id) with ``Reputation`` and the feature columns.

    ``account_age_days`` counts from registration to the latest access seen
    anywhere in the table (one aggregate), so it does not depend on when the
    job runs.
    """
    current = latest_user_versions(users)
    cd = lenient_date("CreationDate")
    la = lenient_date("LastAccessDate")
    reference = current.select(F.max(la).alias("r")).first()["r"]
    ref = F.lit(reference).cast("date") if reference is not None else F.current_date()
    flag = lambda c: has_text(c).cast("double")
    return current.select(
        "site", "Id", "Reputation",
        _log1p("Views").alias("log_views"),
        _log1p("UpVotes").alias("log_up_votes"),
        _log1p("DownVotes").alias("log_down_votes"),
        flag("Location").alias("has_location"),
        flag("WebsiteUrl").alias("has_website"),
        flag("AboutMe").alias("has_about_me"),
        F.col("Age").isNotNull().cast("double").alias("has_age"),
        flag("ProfileImageUrl").alias("has_image"),
        F.log1p(F.coalesce(F.length("AboutMe"), F.lit(0)).cast("double")).alias("log_about_me_length"),
        F.coalesce(F.greatest(F.datediff(la, cd), F.lit(0)), F.lit(0)).cast("double").alias("tenure_days"),
        F.coalesce(F.greatest(F.datediff(ref, cd), F.lit(0)), F.lit(0)).cast("double").alias("account_age_days"),
    )


def _in_training(site: str = "site", uid: str = "Id"):
    return F.pmod(F.xxhash64(site, uid), F.lit(10)) < TRAIN_SHARE


def reputation_model(users: DataFrame, method: str = "linear", max_iter: int = 30, max_depth: int = 4) -> DataFrame:
    """Fit a model of ``log1p(Reputation)`` on 80% of users (a fixed hash
    split of (site, Id)) and score every user.

    ``method="linear"`` (default) is ridge-regularised linear regression on
    standardised features, which cannot overfit badly when the counters carry
    little signal; ``method="gbt"`` fits gradient-boosted trees for data with
    non-linear structure. Returns site, Id, Reputation, predicted_reputation
    and ``split`` (``train`` or ``test``); test rows measure held-out accuracy.
    """
    feats = user_features(users).withColumn("split", F.when(_in_training(), "train").otherwise("test"))
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="raw")]
    if method == "gbt":
        stages.append(GBTRegressor(featuresCol="raw", labelCol="label", maxIter=max_iter, maxDepth=max_depth, seed=7))
    else:
        stages += [
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0),
        ]
    train = feats.where((F.col("split") == "train") & F.col("Reputation").isNotNull()).withColumn(
        "label", F.log1p(F.greatest(F.col("Reputation"), F.lit(0)).cast("double")))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(feats)
    return scored.select(
        "site", "Id", "Reputation",
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_reputation"), "split",
    )


CLUSTER_FEATURES = ["log_reputation", "log_views", "log_up_votes", "log_down_votes", "log_tenure_days"]


def activity_clusters(users: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """K-means segments of users by activity (reputation, views, votes,
    tenure), on standardised log features.

    Returns site, Id, cluster and the cluster's mean reputation and size, so
    segments can be read without the model.
    """
    feats = user_features(users).select(
        "site", "Id", "Reputation",
        F.log1p(F.greatest(F.coalesce("Reputation", F.lit(0)), F.lit(0)).cast("double")).alias("log_reputation"),
        "log_views", "log_up_votes", "log_down_votes",
        F.log1p("tenure_days").alias("log_tenure_days"),
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    assigned = pipeline.fit(feats).transform(feats).select("site", "Id", "Reputation", "cluster")
    summary = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cluster_size"), F.avg("Reputation").alias("cluster_mean_reputation"))
    return assigned.join(F.broadcast(summary), "cluster").select(
        "site", "Id", "cluster", "cluster_size", "cluster_mean_reputation")
