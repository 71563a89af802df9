"""Counts and breakdowns of a voter universe.

All aggregates are exact unless the name says otherwise and run as Spark's
partial (map-side) plus final aggregation, so a county holding a large share
of the voters is pre-aggregated in every task before any shuffle.  Several
levels or dimensions are computed in one scan by unpivoting each record into
one row per level (``inline`` of an array of structs) right before the
partial aggregation.

A household count is the number of distinct non-NULL household keys plus one
for every record without a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorknock.functions.text import district_rule, strip
from doorknock.operators.canonical import vote_count

GEO_LEVELS = [("County", "county"), ("Municipality", "municipality"), ("Precinct", "precinct"),
              ("USC", "usc"), ("STS", "sts"), ("STH", "sth"), ("School District", "school_district")]

BLANK_AREA = "(Blank)"
BLANK_LABEL = "Blank/Unknown"

# Elections of the wide vote history: generals then primaries, newest first.
ELECTIONS = [f"G{y}" for y in range(26, 19, -1)] + [f"P{y}" for y in range(26, 19, -1)]

# Voting method codes -> method label; anything else is "Did Not Vote".
METHODS = {"MB": "Mail Ballot", "AP": "At Poll", "P": "Provisional", "PV": "Provisional",
           "PROVISIONAL": "Provisional"}
DID_NOT_VOTE = "Did Not Vote"

# Age bands: label, order, inclusive upper bound.
AGE_BANDS = [("Under 18", 1, None), ("18-24", 2, 24), ("25-34", 3, 34), ("35-44", 4, 44),
             ("45-54", 5, 54), ("55-64", 6, 64), ("65-74", 7, 74), ("75+", 8, None)]


def households() -> Column:
    key = F.col("household_key")
    return (F.count_distinct(key) + F.count_if(key.isNull())).cast("bigint")


def unpivot(df: DataFrame, pairs: list[tuple[str, Column]], key: str, value: str,
            keep: list[str] = ()) -> DataFrame:
    """One output row per (key, value) pair and input row; ``keep`` columns ride along."""
    arr = F.array(*[F.struct(F.lit(k).alias(key), v.alias(value)) for k, v in pairs])
    return df.select(*keep, F.inline(arr))


def counts_by_area(v: DataFrame, levels=GEO_LEVELS) -> DataFrame:
    present = [(label, c) for label, c in levels if c in v.columns]
    if not present:
        return v.sparkSession.createDataFrame(
            [], "level string, area string, individuals bigint, households bigint, rank int")
    pairs = [(label, F.coalesce(F.col(c).cast("string"), F.lit(BLANK_AREA))) for label, c in present]
    long = unpivot(v, pairs, "level", "area", keep=["household_key"])
    agg = long.groupBy("level", "area").agg(F.count("*").alias("individuals"),
                                             households().alias("households"))
    w = Window.partitionBy("level").orderBy(F.desc("individuals"), F.asc("area"))
    return agg.withColumn("rank", F.row_number().over(w))


def area_counts(v: DataFrame, column: str) -> DataFrame:
    """Individuals and households per value of one column; NULL as (Blank)."""
    area = F.coalesce(F.col(column).cast("string"), F.lit(BLANK_AREA)) if column in v.columns \
        else F.lit(BLANK_AREA)
    return v.groupBy(area.alias("area")).agg(F.count("*").alias("individuals"),
                                             households().alias("households"))


def universe_metrics(v: DataFrame) -> DataFrame:
    def distinct_of(c):
        return F.count_distinct(F.col(c)) if c in v.columns else F.lit(0)
    return v.agg(
        F.count("*").alias("voters"), households().alias("households"),
        F.count_if("has_email").cast("bigint").alias("emails"),
        F.count_if("has_landline").cast("bigint").alias("landlines"),
        F.count_if("has_mobile").cast("bigint").alias("mobiles"),
        distinct_of("county").cast("bigint").alias("counties"),
        distinct_of("precinct").cast("bigint").alias("precincts"))


def category_breakdowns(v: DataFrame) -> DataFrame:
    pairs = [("party_group", F.col("party_group")), ("gender_group", F.col("gender_group")),
             ("age_range", F.col("age_range_label"))]
    long = unpivot(v, pairs, "dimension", "label").where(F.col("label").isNotNull() & (F.col("label") != ""))
    agg = long.groupBy("dimension", "label").agg(F.count("*").alias("voters"))
    w = Window.partitionBy("dimension").orderBy(F.desc("voters"), F.asc("label"))
    return agg.withColumn("rank", F.row_number().over(w))


def breakdown_with_blanks(v: DataFrame) -> DataFrame:
    def label(c):
        if c not in v.columns:
            return F.lit(BLANK_LABEL)
        t = strip(F.col(c))
        return F.when(t.isNull() | (t == ""), F.lit(BLANK_LABEL)).otherwise(t)
    pairs = [("Party", label("party")), ("Gender", label("gender")), ("Age_Range", label("age_range"))]
    long = unpivot(v, pairs, "dimension", "label")
    return long.groupBy("dimension", "label").agg(F.count("*").alias("voters"))


def age_band(age: Column) -> tuple[Column, Column]:
    band = F.when(age.isNull(), F.lit(BLANK_LABEL)).when(age < 18, F.lit("Under 18"))
    order = F.when(age.isNull(), F.lit(99)).when(age < 18, F.lit(1))
    for name, rank, upper in AGE_BANDS[1:-1]:
        band = band.when(age <= upper, F.lit(name))
        order = order.when(age <= upper, F.lit(rank))
    return band.otherwise(F.lit("75+")), order.otherwise(F.lit(8))


def age_bands(v: DataFrame) -> DataFrame:
    band, order = age_band(F.col("age_num"))
    return (v.groupBy(band.alias("band"), order.cast("int").alias("band_order"))
            .agg(F.count("*").alias("voters")))


def facet_bounds(v: DataFrame) -> DataFrame:
    return v.agg(F.min("age_num").cast("bigint").alias("age_min"),
                 F.max("age_num").cast("bigint").alias("age_max"),
                 F.min("mail_score").alias("score_min"), F.max("mail_score").alias("score_max"))


def party_shares_by_county(v: DataFrame) -> DataFrame:
    counts = v.groupBy("county", "party_group").agg(F.count("*").alias("voters"))
    total = F.sum("voters").over(Window.partitionBy("county"))
    share = F.when(total == 0, F.lit(0.0)).otherwise(F.col("voters") * 100.0 / total)
    return counts.withColumn("share_pct", share)


def vote_method(c: Column) -> Column:
    u = F.upper(F.coalesce(strip(c), F.lit("")))
    items = [x for code, label in METHODS.items() for x in (F.lit(code), F.lit(label))]
    return F.coalesce(F.element_at(F.create_map(*items), u), F.lit(DID_NOT_VOTE))


def election_columns(v: DataFrame, election: str) -> tuple[Column, Column]:
    """(party, method) of one election; an absent column reads as empty."""
    base = election.lower()
    p = f"{base}_p"
    m = f"{base}_vm"
    party = F.upper(F.coalesce(strip(F.col(p)), F.lit(""))) if p in v.columns else F.lit("")
    method = vote_method(F.col(m)) if m in v.columns else F.lit(DID_NOT_VOTE)
    return party, method


def vote_method_by_county(v: DataFrame) -> DataFrame:
    pairs = [(e, election_columns(v, e)[1]) for e in ELECTIONS]
    long = unpivot(v, pairs, "election", "method", keep=["county"])
    return long.groupBy("county", "election", "method").agg(F.count("*").alias("voters"))


def approx_households_by_precinct(v: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of households per county and precinct.

    At ``rsd=0.01`` the sketch keeps 2^14 registers; below about 11,000
    households per group it uses linear counting, whose error at the size of a
    precinct is well under one percent."""
    key = F.col("household_key")
    est = F.approx_count_distinct(key, rsd) + F.count_if(key.isNull())
    return v.groupBy("county", "precinct").agg(F.count("*").alias("individuals"),
                                               est.cast("double").alias("households_est"))


def approx_age_quantiles_by_county(v: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of age per county from Spark's quantile sketch (rank error 1/accuracy)."""
    q = F.percentile_approx("age_num", [0.25, 0.5, 0.75], accuracy)
    out = (v.where(F.col("age_num").isNotNull())
           .groupBy("county").agg(F.count("*").alias("n"), q.alias("q")))
    return out.select("county", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                      F.col("q")[2].alias("q75"))


def contact_channel_counts(v: DataFrame) -> DataFrame:
    return v.groupBy("has_email", "has_landline", "has_mobile").agg(F.count("*").alias("voters"))


def vote_history_distribution(v: DataFrame) -> DataFrame:
    pairs = [(kind, vote_count(F.col(c))) for kind, c in
             (("all", "v4a"), ("general", "v4g"), ("primary", "v4p")) if c in v.columns]
    if not pairs:
        return v.sparkSession.createDataFrame([], "kind string, votes bigint, voters bigint")
    long = unpivot(v, pairs, "kind", "votes")
    return long.groupBy("kind", "votes").agg(F.count("*").alias("voters"))


def summary_measures() -> list[Column]:
    """The measures of the statewide and district summary tables."""
    def n(cond):
        return F.count_if(cond).cast("bigint")
    pg, gg = F.col("party_group"), F.col("gender_group")
    ma, mb = F.col("mail_application"), F.col("mail_ballot")
    return [
        F.count("*").alias("voters"), households().alias("households"),
        n(pg == "D").alias("dem"), n(pg == "R").alias("rep"), n(~pg.isin("D", "R")).alias("other"),
        n(gg == "M").alias("male"), n(gg == "F").alias("female"),
        n(~gg.isin("M", "F")).alias("neither"),
        n(ma == "APP").alias("applied"), n(ma == "DEC").alias("declined"),
        n(ma == "DNA").alias("did_not_apply"),
        n(mb == "NS").alias("not_sent"), n(mb == "NV").alias("not_voted"), n(mb == "V").alias("voted"),
        n(F.col("mail_permanent") == "Y").alias("permanent"),
        n(F.col("has_email")).alias("emails"), n(F.col("has_mobile")).alias("mobiles"),
    ]


def district_summaries(v: DataFrame) -> DataFrame:
    """The statewide overview (level State, area All) and one row per value of
    county, usc, sts and sth, all from one scan."""
    pairs = [("State", F.lit("All"))]
    pairs += [(label, F.col(c).cast("string")) for label, c in
              (("County", "county"), ("USC", "usc"), ("STS", "sts"), ("STH", "sth")) if c in v.columns]
    keep = ["household_key", "party_group", "gender_group", "mail_application", "mail_ballot",
            "mail_permanent", "has_email", "has_mobile"]
    long = unpivot(v, pairs, "level", "area", keep=keep)
    return long.groupBy("level", "area").agg(*summary_measures())


def offered_support_levels(spark: SparkSession, results: DataFrame | None) -> DataFrame:
    """(value): the support levels that walk results name, or the usual four if none does."""
    defaults = spark.createDataFrame([(s,) for s in ("Strong", "Lean", "Undecided", "Oppose")], "value string")
    if results is None:
        return defaults
    seen = results.select(F.col("support_level").alias("value")).where(F.col("value") != "").distinct()
    has_any = seen.select(F.lit(1).alias("_k")).limit(1)
    fallback = defaults.withColumn("_k", F.lit(1)).join(has_any, "_k", "left_anti").drop("_k")
    return seen.unionByName(fallback)


def facet_values(v: DataFrame, support_levels: DataFrame | None) -> DataFrame:
    """Distinct filter values among active voters, with their display order.

    Raw geography facets keep values whose trim is non-empty; district facets
    are cleaned; canonical facets drop empty values.  Districts and vote
    history put numbers first in numeric order, then other text."""
    raw_facets = [("County", "county"), ("Municipality", "municipality"), ("Precinct", "precinct"),
                  ("School District", "school_district"), ("HH-Party", "hh_party"),
                  ("CalculatedParty", "calculated_party")]
    pairs = [(label, F.when(strip(F.col(c)) != "", F.col(c).cast("string")))
             for label, c in raw_facets if c in v.columns]
    pairs += [(label, F.when(district_rule(F.col(c)) != "", district_rule(F.col(c))))
              for label, c in (("USC", "usc"), ("STS", "sts"), ("STH", "sth")) if c in v.columns]
    pairs += [(c, F.when(F.col(c) != "", F.col(c))) for c in
              ("party_group", "gender_group", "vote_history", "mail_application", "mail_ballot",
               "mail_permanent")]
    values = (unpivot(v, pairs, "facet", "value").where(F.col("value").isNotNull())
              .groupBy("facet", "value").agg(F.lit(1).alias("_one")).drop("_one"))
    support = offered_support_levels(v.sparkSession, support_levels)
    values = values.unionByName(support.select(F.lit("support_level").alias("facet"), "value"))
    numeric_first = F.col("facet").isin("USC", "STS", "STH", "vote_history")
    num = F.when(F.col("facet") == "vote_history",
                 F.regexp_extract(F.col("value"), r"(\d+)", 1).try_cast("double"))\
        .otherwise(F.col("value").try_cast("double"))
    num = F.when(numeric_first, num)
    w = Window.partitionBy("facet").orderBy(F.col("_num").asc_nulls_last(), F.col("value"))
    return (values.withColumn("_num", num)
            .withColumn("position", F.row_number().over(w)).drop("_num"))


def county_universe_counts(v: DataFrame) -> DataFrame:
    """Individuals and households per county (NULL as (Blank))."""
    return area_counts(v, "county")


def age_band_columns() -> list[str]:
    return [b[0] for b in AGE_BANDS] + [BLANK_LABEL]

