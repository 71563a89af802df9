"""Learned voter scores with Spark ML.

Features come from the voter record only: age, vote counts, how often the
voter used each voting method, the party recorded in each election, party
and gender groups, modelled and household party, and contact channels.
Training and scoring are distributed (``pyspark.ml``); held-out voters (IDs
ending in 0 or 1) are never used for training so the score's quality can be
measured on them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorknock.functions.text import col_or_null, up
from doorknock.operators.canonical import vote_count
from doorknock.operators.summaries import DID_NOT_VOTE, ELECTIONS, election_columns
from doorknock.session import cut_lineage

CATEGORICAL = ["party_group", "gender_group", "_calc_party", "_hh_party", "_age_band"]


def is_held_out(voter_id) -> F.Column:
    """Voters whose ID ends in 0 or 1 form the test set."""
    return F.substring(voter_id, -1, 1).isin("0", "1")


def voter_features(v: DataFrame, exclude_mail: bool) -> DataFrame:
    """Numeric and categorical feature columns for every record of ``v``."""
    cols = v.columns
    feats = {}
    methods = {"Mail Ballot": [], "At Poll": [], "Provisional": []}
    parties = {"D": [], "R": []}
    for e in ELECTIONS:
        party, method = election_columns(v, e)
        for label in methods:
            methods[label].append(F.when(method == label, 1).otherwise(0))
        for p in parties:
            parties[p].append(F.when(party == p, 1).otherwise(0))
    feats["_mail_votes"] = sum(methods["Mail Ballot"][1:], methods["Mail Ballot"][0]).cast("double")
    feats["_poll_votes"] = sum(methods["At Poll"][1:], methods["At Poll"][0]).cast("double")
    feats["_prov_votes"] = sum(methods["Provisional"][1:], methods["Provisional"][0]).cast("double")
    feats["_d_votes"] = sum(parties["D"][1:], parties["D"][0]).cast("double")
    feats["_r_votes"] = sum(parties["R"][1:], parties["R"][0]).cast("double")
    for c in ("v4a", "v4g", "v4p"):
        feats[f"_{c}"] = (vote_count(F.col(c)) if c in cols else F.lit(0)).cast("double")
    age = F.col("age_num")
    feats["_age"] = F.coalesce(age, F.lit(50.0))
    feats["_age_missing"] = F.when(age.isNull(), 1.0).otherwise(0.0)
    feats["_age_band"] = F.coalesce((F.floor(age / 10) * 10).cast("string"), F.lit("unknown"))
    for c in ("has_email", "has_landline", "has_mobile"):
        feats[f"_{c}"] = F.col(c).cast("double")
    feats["_calc_party"] = up(F.col("calculated_party")) if "calculated_party" in cols else F.lit("")
    feats["_hh_party"] = up(F.col("hh_party")) if "hh_party" in cols else F.lit("")
    if not exclude_mail:
        feats["_score"] = F.coalesce(F.col("mail_score"), F.lit(0.0))
    out = v.withColumns(feats)
    # Category values become one-hot slots; an empty value gets a name.
    return out.withColumns({c: F.when(F.coalesce(F.col(c), F.lit("")) == "", F.lit("(blank)"))
                            .otherwise(F.col(c)) for c in CATEGORICAL})


def _numeric(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("_") and c not in CATEGORICAL]


def fit(labelled: DataFrame, categorical: list[str]) -> PipelineModel:
    """Train on ``labelled``: category columns, numbers named with a leading ``_`` and ``label``."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                            outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep")
    numbers = [c for c in _numeric(labelled) if c not in categorical]
    assembler = VectorAssembler(inputCols=numbers + [f"{c}_oh" for c in categorical],
                                outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    # Iterative training re-reads its input on every pass: materialise it once.
    return Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(cut_lineage(labelled))


def fit_and_score(features: DataFrame, labelled: DataFrame, out_col: str) -> DataFrame:
    """Train on ``labelled`` (features plus ``label``) and score ``features``."""
    scored = fit(labelled, CATEGORICAL).transform(features)
    return scored.select("voter_id", vector_to_array("probability")[1].alias(out_col))


def mail_propensity(v: DataFrame) -> DataFrame:
    """Probability of applying for a mail ballot, for every record of ``v``.

    Labels: APP is 1, DEC or DNA is 0.  Mail application, ballot, permanent
    list and vendor score columns are not used as features."""
    feats = voter_features(v, exclude_mail=True)
    feats = feats.select("voter_id", "mail_application", "party_group", "gender_group",
                         *[c for c in feats.columns if c.startswith("_")])
    label = (F.when(F.col("mail_application") == "APP", 1.0)
             .when(F.col("mail_application").isin("DEC", "DNA"), 0.0))
    train = feats.withColumn("label", label).where(F.col("label").isNotNull() & ~is_held_out(F.col("voter_id")))
    return fit_and_score(feats, train, "propensity")


def support_score(v: DataFrame, walk: DataFrame) -> DataFrame:
    """Probability of being a supporter (Strong or Lean) from canvass support
    levels, for every record of ``v``."""
    feats = voter_features(v, exclude_mail=False)
    keep = ["voter_id", "party_group", "gender_group", *[c for c in feats.columns if c.startswith("_")]]
    feats = feats.select(*keep)
    level = F.lower(F.col("support_level"))
    labels = (walk.select("voter_id", F.when(level.isin("strong", "lean"), 1.0)
                          .when(level.isin("undecided", "oppose"), 0.0).alias("label"))
              .where(F.col("label").isNotNull()))
    train = feats.join(labels, "voter_id").where(~is_held_out(F.col("voter_id")))
    return fit_and_score(feats, train, "support")


# Place, registration and the last votes before an election, the newest first; a step back gives the election before.
PAST_GENERALS, PAST_PRIMARIES = ("G25", "G24", "G23", "G22"), ("P25", "P24", "P23")
BEFORE_G25 = {"G25": "G24", "G24": "G23", "G23": "G22", "G22": "G20", "P25": "P24", "P24": "P23", "P23": "P22"}
G25_DAY = "2025-11-04"


def _turnout_features(v: DataFrame, step_back: bool, day: str) -> dict[str, F.Column]:
    """What was known of a voter before an election on ``day``: past votes by how long ago, age, party, place, registration."""
    feats = {}
    for e in (*PAST_GENERALS, *PAST_PRIMARIES):
        method = election_columns(v, BEFORE_G25[e] if step_back else e)[1]
        feats[f"_voted_{e.lower()}_ago"] = F.when(method == DID_NOT_VOTE, 0.0).otherwise(1.0)
    years = F.datediff(F.lit(day).cast("date"), F.col("registered_at").cast("date")) / 365.25
    feats["_registered_years"] = F.coalesce(F.greatest(F.least(years, F.lit(40.0)), F.lit(0.0)), F.lit(10.0))
    feats["_registered_lately"] = F.when(years < 1, 1.0).otherwise(0.0)
    age = F.col("age_num")
    feats["_age"] = F.coalesce(age, F.lit(50.0))
    feats["_age_band"] = F.coalesce((F.floor(age / 10) * 10).cast("string"), F.lit("unknown"))
    text = {"party_group": F.col("party_group"), "gender_group": F.col("gender_group"), "_age_band": feats["_age_band"],
            "_calc_party": up(col_or_null("calculated_party", v.columns)), "_hh_party": up(col_or_null("hh_party", v.columns)),
            "_county": up(F.col("county"))}
    return feats | {n: F.when(F.coalesce(c, F.lit("")) == "", F.lit("(blank)")).otherwise(c) for n, c in text.items()}


def turnout(v: DataFrame) -> DataFrame:
    """(voter_id, g25_turnout, next_turnout) for every record of ``v``: the probability of voting in a general election.

    The model learns G25 from what was known before it, never from later columns.
    The next election is then foreseen with the same model, every past election
    having moved one place further back."""
    rows = v.select("voter_id", "registered_at", election_columns(v, "G25")[1].alias("method"),
                    F.struct(*(c.alias(n) for n, c in _turnout_features(v, True, G25_DAY).items())).alias("then"),
                    F.struct(*(c.alias(n) for n, c in _turnout_features(v, False, "2026-11-03").items())).alias("now"))
    rows = cut_lineage(rows)
    train = (rows.where(~is_held_out(F.col("voter_id")) & F.coalesce(F.col("registered_at") < F.date_add(F.lit(G25_DAY).cast("date"), 1), F.lit(True)))
             .select("then.*", F.when(F.col("method") == DID_NOT_VOTE, 0.0).otherwise(1.0).alias("label")))
    model = fit(train, [*CATEGORICAL, "_county"])
    seen = model.transform(rows.select("voter_id", "now", "then.*")).select(
        "voter_id", vector_to_array("probability")[1].alias("g25_turnout"), "now.*")
    return model.transform(seen).select("voter_id", "g25_turnout", vector_to_array("probability")[1].alias("next_turnout"))
