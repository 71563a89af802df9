"""Learned scores: held-out accuracy (area under the ROC curve)."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from doorknock.plans import canvass, voters

def held_out():
    """Voters whose ID ends in 0 or 1 are never used for training."""
    return F.substring("voter_id", -1, 1).isin("0", "1")


def auc(scored, labels, column):
    test = labels.where(held_out()).join(scored.dropDuplicates(["voter_id"]), "voter_id")
    return BinaryClassificationEvaluator(rawPredictionCol=column).evaluate(test)


def test_mail_propensity_auc(spark, sf01):
    scores = voters.mail_propensity_model(spark, sf01)
    active = voters.active_voters(spark, sf01).dropDuplicates(["voter_id"])
    labels = (active.where(F.col("mail_application").isin("APP", "DEC", "DNA"))
              .select("voter_id", (F.col("mail_application") == "APP").cast("double").alias("label")))
    assert scores.count() == voters.active_voters(spark, sf01).count()
    assert scores.where((F.col("propensity") < 0) | (F.col("propensity") > 1)).count() == 0
    assert auc(scores, labels, "propensity") >= 0.72


def test_support_score_auc(spark, sf01):
    scores = voters.support_level_model(spark, sf01)
    level = F.lower("support_level")
    labels = (canvass.walk_results(spark, sf01)
              .select("voter_id", F.when(level.isin("strong", "lean"), 1.0)
                      .when(level.isin("undecided", "oppose"), 0.0).alias("label"))
              .where(F.col("label").isNotNull())
              .join(voters.active_voters(spark, sf01).select("voter_id").distinct(), "voter_id"))
    assert auc(scores, labels, "support") >= 0.80


def test_turnout(spark, sf01):
    active = voters.active_voters(spark, sf01)
    scores = voters.turnout_model(spark, sf01).persist()
    assert scores.count() == active.count()
    assert scores.where("g25_turnout between 0 and 1 and next_turnout between 0 and 1").count() == active.count()
    voted = F.upper(F.trim("g25_vm")).isin("AP", "MB", "P", "PV", "PROVISIONAL")
    people = active.dropDuplicates(["voter_id"]).select("voter_id", "registered_at", F.coalesce(voted, F.lit(False)).cast("double").alias("label"))
    labels = people.where("registered_at is null or registered_at <= '2025-11-04'")
    assert auc(scores, labels, "g25_turnout") >= 0.70
    test = labels.where(held_out()).join(scores.dropDuplicates(["voter_id"]), "voter_id")
    mean, share = test.agg(F.avg("g25_turnout"), F.avg("label")).first()
    assert abs(mean - share) < 0.04
    means = dict(people.join(scores, "voter_id").groupBy("label").agg(F.avg("next_turnout")).collect())
    assert means[1.0] > means[0.0]
    scores.unpersist()
