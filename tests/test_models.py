import os
import random

from pyspark.sql import functions as F

from dumpworks.operators import models
from dumpworks.sources.tables import USER_COLUMNS, user_profiles
from tests.conftest import data_root


def _made_up_users(spark, n=3000):
    # Made-up users whose reputation follows their views and up-votes, so a
    # model has something to learn.
    rnd = random.Random(5)
    rows = []
    for i in range(n):
        views = rnd.randint(0, 5000)
        up = rnd.randint(0, 300)
        rep = int(3 * views ** 0.8 + 10 * up + rnd.randint(0, 50))
        rows.append((i, rep, "2015-01-01T00:00:00.000", f"user{i}", "2019-01-01T00:00:00.000", None, None,
                     None, views, up, 0, i, None, None, "s"))
    schema = ("Id long, Reputation long, CreationDate string, DisplayName string, LastAccessDate string, "
              "WebsiteUrl string, Location string, AboutMe string, Views long, UpVotes long, DownVotes long, "
              "AccountId long, Age long, ProfileImageUrl string, site string")
    return spark.createDataFrame(rows, schema).select(*USER_COLUMNS)


def _held_out_errors(scored):
    log_rep = F.log1p(F.greatest("Reputation", F.lit(0)))
    mean = scored.where("split = 'train' AND Reputation IS NOT NULL").select(F.avg(log_rep)).first()[0]
    return scored.where("split = 'test' AND Reputation IS NOT NULL").select(
        F.avg((log_rep - F.log1p("predicted_reputation")) ** 2).alias("model"),
        F.avg((log_rep - F.lit(mean)) ** 2).alias("mean"),
    ).first()


def test_reputation_model_learns_held_out_signal(spark):
    users = _made_up_users(spark)
    for method in ("linear", "gbt"):
        err = _held_out_errors(models.reputation_model(users, method=method, max_iter=15))
        assert err.model < 0.5 * err.mean, method


def test_reputation_model_scores_every_user(spark):
    users = user_profiles(spark, os.path.join(data_root(), "sf0.01"))
    scored = models.reputation_model(users)
    assert scored.count() == users.select("site", "Id").distinct().count()
    assert scored.where(F.col("predicted_reputation").isNull()).count() == 0


def test_activity_clusters_assign_every_user(spark):
    users = user_profiles(spark, os.path.join(data_root(), "sf0.01"))
    out = models.activity_clusters(users, k=4)
    assert out.count() == users.select("site", "Id").distinct().count()
    sizes = {r.cluster: r.cluster_size for r in out.select("cluster", "cluster_size").distinct().collect()}
    assert sum(sizes.values()) == out.count() and 1 < len(sizes) <= 4
