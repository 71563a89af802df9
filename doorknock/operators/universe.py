"""Universes: named filter sets over canonical voters.

A :class:`Universe` holds the choices of the filter form.  Filters combine
with AND and the values inside one filter with OR; an unset filter (missing,
empty, ``All`` or ``Any``) is left out of the predicate altogether, so Spark
sees only the comparisons that matter.  Active status is always required.
"""

from __future__ import annotations

import datetime as _dt
import json
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorknock.functions.text import strip
from doorknock.operators.canonical import active, vote_count
from doorknock.operators.membership import tallies, universes_of
from doorknock.operators.summaries import age_band, age_band_columns
from doorknock.session import cut_lineage

ELECTION_DAY = _dt.date(2026, 11, 3)
UNSET = ("All", "Any")

# Filter-form choices for the three contact channels: key -> (has, lacks).
CHANNEL_CHOICES = {
    "has_email": ("Has Email", "No Email"),
    "has_landline": ("Has Landline", "No Landline"),
    "has_mobile": ("Has Mobile", "No Mobile"),
}

# Choices on canvass results: key -> (flag, choice that wants it, choice that rules it out).
FOLLOW_UP_CHOICES = {
    "contact_status": ("is_contacted", "Contacted", "Not Contacted"),
    "global_nh": ("is_not_home", "Yes", "No"),
    "global_follow_up": ("is_follow_up", "Yes", "No"),
}


def _values(value) -> tuple:
    """A filter's values as a flat tuple of strings; () when unset."""
    if value is None or (isinstance(value, str) and value in UNSET):
        return ()
    if not isinstance(value, (list, tuple)):
        value = [value]
    flat = []
    for item in value:
        if isinstance(item, (list, tuple)):
            flat.extend(item)
        else:
            flat.append(item)
    flat = [str(x) for x in flat if x is not None]
    if not flat or any(x in UNSET for x in flat):
        return ()
    return tuple(flat)


def _range(value):
    if value is None or not isinstance(value, (list, tuple)) or len(value) != 2:
        return None
    try:
        return float(value[0]), float(value[1])
    except (TypeError, ValueError):
        return None


@dataclass(frozen=True)
class Universe:
    county: tuple = ()
    municipality: tuple = ()
    precinct: tuple = ()
    usc: tuple = ()
    sts: tuple = ()
    sth: tuple = ()
    school_district: tuple = ()
    party: tuple = ()
    household_party: tuple = ()
    calculated_party: tuple = ()
    gender: tuple = ()
    age_range: tuple = ()
    age: tuple | None = None
    vote_history_kind: str = "All"
    vote_history: tuple | None = None
    mail_application: tuple = ()
    mail_ballot: tuple = ()
    mail_permanent: tuple = ()
    mail_score: tuple | None = None
    new_reg_months: int = 0
    channels: dict = field(default_factory=dict)
    # Canvass results: (flag, wanted) pairs and support levels.
    follow_up: tuple = ()
    support_level: tuple = ()

    @classmethod
    def from_filters(cls, filters: dict) -> "Universe":
        """Build from the stored JSON object of a saved universe."""
        f = filters or {}
        months = f.get("new_reg_months") or 0
        try:
            months = int(months)
        except (TypeError, ValueError):
            months = 0
        channels = {}
        for key, (has, lacks) in CHANNEL_CHOICES.items():
            choice = f.get(key)
            if choice == has:
                channels[key] = True
            elif choice == lacks:
                channels[key] = False
        follow_up = tuple((flag, f.get(key) == yes) for key, (flag, yes, no) in FOLLOW_UP_CHOICES.items()
                          if f.get(key) in (yes, no))
        kind = f.get("vote_history_type") or "All"
        return cls(
            county=_values(f.get("County")), municipality=_values(f.get("Municipality")),
            precinct=_values(f.get("Precinct")), usc=_values(f.get("USC")),
            sts=_values(f.get("STS")), sth=_values(f.get("STH")),
            school_district=_values(f.get("School District")),
            party=_values(f.get("party_pick")), household_party=_values(f.get("hh_party_pick")),
            calculated_party=_values(f.get("calc_party_pick")),
            gender=_values(f.get("gender_pick")), age_range=_values(f.get("age_range_pick")),
            age=_range(f.get("age_slider")), vote_history_kind=str(kind),
            vote_history=_range(f.get("vote_history_range")),
            mail_application=_values(f.get("mib_applied_pick")),
            mail_ballot=_values(f.get("mib_ballot_pick")),
            mail_permanent=_values(f.get("mb_perm_pick")),
            mail_score=_range(f.get("mb_score_slider")), new_reg_months=months,
            channels=channels, follow_up=follow_up, support_level=_values(f.get("global_support_level")),
        )

    @classmethod
    def from_json(cls, text: str) -> "Universe":
        try:
            parsed = json.loads(text) if text else {}
        except ValueError:
            parsed = {}
        return cls.from_filters(parsed if isinstance(parsed, dict) else {})

    def conditions(self, columns, as_of: _dt.date = ELECTION_DAY) -> dict:
        """The filters that are set, over a frame from ``with_canonical``: what each asks for -> how to build its test.

        Equal keys mean equal tests, so that many universes can share them."""
        out = {("status",): lambda: F.col("status") == "A"}
        if "voter_status" in columns:
            # A NULL status is never active; this test reaches the Parquet scan.
            out = {("voter_status",): lambda: F.col("voter_status").isNotNull()} | out

        def one_of(name: str, picked: tuple, c=None):
            if picked:
                out[name, picked] = lambda: (F.col(name) if c is None else c()).isin(*picked)

        for name, picked in (("county", self.county), ("municipality", self.municipality),
                             ("precinct", self.precinct), ("school_district", self.school_district),
                             ("hh_party", self.household_party),
                             ("calculated_party", self.calculated_party)):
            if name in columns:
                one_of(name, picked)
        for name, picked in (("usc", self.usc), ("sts", self.sts), ("sth", self.sth)):
            if name in columns:
                ready = f"_{name}_text" in columns
                one_of(name, picked, lambda n=name, r=ready: F.col(f"_{n}_text") if r else district_text(F.col(n)))
        for name, picked in (("party_group", self.party), ("gender_group", self.gender),
                             ("age_range_label", self.age_range),
                             ("mail_application", self.mail_application),
                             ("mail_ballot", self.mail_ballot),
                             ("mail_permanent", self.mail_permanent)):
            one_of(name, picked)
        for name, limits in (("age_num", self.age), ("mail_score", self.mail_score)):
            if limits is not None:
                out[name, limits] = lambda n=name, x=limits: F.col(n).between(*x)
        if self.vote_history is not None:
            chosen = {"General": "v4g", "Primary": "v4p"}.get(self.vote_history_kind, "v4a")
            chosen = chosen if chosen in columns else "v4a"
            if chosen in columns:
                count = lambda: F.col(f"_{chosen}_n") if f"_{chosen}_n" in columns else vote_count(F.col(chosen))
                out[chosen, self.vote_history] = lambda: count().between(*self.vote_history)
        if self.new_reg_months and self.new_reg_months > 0:
            out["registered_at", self.new_reg_months] = lambda: F.col("registered_at") >= registered_since(self.new_reg_months, as_of)
        for key, wanted in self.channels.items():
            out[key, wanted] = lambda k=key, w=wanted: F.col(k) == F.lit(w)
        return out

    def predicate(self, columns, as_of: _dt.date = ELECTION_DAY) -> Column:
        """One boolean Column over a frame from ``with_canonical``; follow-up filters are not part of it."""
        return reduce(Column.__and__, (test() for test in self.conditions(columns, as_of).values()))

    def follow_up_tests(self) -> tuple[list[Column], list[Column]]:
        """Tests over canvass results that a voter must meet, and those that it must not."""
        must, must_not = [], []
        for flag, wanted in self.follow_up:
            (must if wanted else must_not).append(F.col(flag))
        if self.support_level:
            must.append(F.lower("support_level").isin(*(x.lower() for x in self.support_level)))
        return must, must_not


def registered_since(months: int, as_of: _dt.date = ELECTION_DAY) -> Column:
    """The first moment of the ``months`` before ``as_of``."""
    return F.add_months(F.lit(as_of), -int(months)).cast("timestamp")


def district_text(c: Column) -> Column:
    """District number as compared by filters: trimmed text without a trailing .0."""
    return F.regexp_replace(strip(c.cast("string")), r"\.0+$", "")


def with_filter_fields(v: DataFrame) -> DataFrame:
    """Add the derived values that many predicates share (vote counts and
    district text), so a scan evaluating many universes computes them once."""
    extra = {f"_{c}_n": vote_count(F.col(c)) for c in ("v4a", "v4g", "v4p") if c in v.columns}
    extra.update({f"_{c}_text": district_text(F.col(c)) for c in ("usc", "sts", "sth") if c in v.columns})
    return v.withColumns(extra)


def select_universe(v: DataFrame, universe: Universe, results: DataFrame | None = None) -> DataFrame:
    """The voters of one universe.

    ``results`` (voter_id, follow-up flags) is read only if the universe filters
    on canvass results: what voters must show becomes a semi-join, what they must
    not show an anti-join."""
    v = v.where(universe.predicate(v.columns))
    if results is None:
        return v
    must, must_not = universe.follow_up_tests()
    for tests, combine, how in ((must, Column.__and__, "left_semi"), (must_not, Column.__or__, "left_anti")):
        if tests:
            ids = results.where(reduce(combine, tests)).select(F.col("voter_id").alias("_id"))
            v = v.join(ids, F.col("voter_id") == F.col("_id"), how)
    return v


def universe_members(v: DataFrame, named: dict, follow_up: bool = True) -> DataFrame:
    """The active voters with ``sets``: the places in ``named`` of the universes that they belong to.

    ``v`` must carry the follow-up flags if any universe filters on them, unless
    ``follow_up`` is off, which leaves those filters out."""
    v = with_filter_fields(active(v))
    accepted = {"status": {}}
    for place, universe in enumerate(named.values()):
        for name, *wanted in universe.conditions(v.columns):
            if wanted:
                accepted.setdefault(name, {})[place] = wanted[0]
        if follow_up:
            for flag, wanted in universe.follow_up:
                accepted.setdefault(flag, {})[place] = wanted
            if universe.support_level:
                accepted.setdefault("support_level", {})[place] = tuple(x.lower() for x in universe.support_level)
    values = {name: F.col(next((c for c in (f"_{name}_n", f"_{name}_text") if c in v.columns), name)) for name in accepted}
    for name, column in values.items():
        wanted = accepted[name]
        if name == "registered_at":
            # How many of the registration dates asked for are reached; the latest date is reached last.
            months = sorted(set(wanted.values()), reverse=True)
            values[name] = sum((F.coalesce(column >= registered_since(m), F.lit(False)).cast("double") for m in months), F.lit(0.0))
            accepted[name] = {place: (months.index(m) + 1.0, float(len(months))) for place, m in wanted.items()}
        elif any(isinstance(x, bool) for x in wanted.values()):
            values[name] = F.coalesce(column, F.lit(False))
            accepted[name] = {place: [x] for place, x in wanted.items()}
        elif any(isinstance(x[0], float) for x in wanted.values()):
            values[name] = column.cast("double")
        else:
            values[name] = (F.lower(column) if name == "support_level" else column).cast("string")
            accepted[name] = {place: set(x) for place, x in wanted.items()}
    return v.withColumn("sets", universes_of(len(named), accepted, values))


def universe_groups(v: DataFrame, named: dict) -> DataFrame:
    """(sets, voters): how many voters belong to exactly these universes, given by their places in ``named``."""
    return cut_lineage(universe_members(v, named, follow_up=False).select("sets").groupBy("sets")
                       .agg(F.count("*").alias("voters")))


def by_area(named: dict) -> dict:
    """``named`` with universes of the same area side by side, which makes a voter's universes faster to find."""
    area = lambda u: [sorted(x) or ["\U0010ffff"] for x in (u.county, u.precinct, u.municipality, u.party)]
    return dict(sorted(named.items(), key=lambda item: area(item[1])))


def _names(spark: SparkSession, named: dict) -> DataFrame:
    return spark.createDataFrame(list(enumerate(named)), "place int, name string")


def count_universes(v: DataFrame, named: dict) -> DataFrame:
    """(name, voters) of several universes in one scan."""
    named = by_area(named)
    names = _names(v.sparkSession, named)
    if not named:
        return names.selectExpr("name", "0L as voters")
    counts = (universe_members(v, named, follow_up=False).select(F.explode("sets").alias("place")).groupBy("place")
              .agg(F.count("*").alias("voters")))
    return names.join(counts, "place", "left").select("name", F.coalesce("voters", F.lit(0).cast("bigint")).alias("voters"))


def universe_overlap(v: DataFrame, named: dict) -> DataFrame:
    """(name_a, name_b, shared, shared_pct) of every two universes that share voters.

    ``shared_pct`` is the share of the smaller universe.  Pairs are made from the
    distinct combinations of universes, not from voters."""
    if not named:
        return v.sparkSession.createDataFrame([], "name_a string, name_b string, shared bigint, shared_pct double")
    named = by_area(named)
    groups = universe_groups(v, named)
    sizes = groups.select(F.explode("sets").alias("a"), "voters").groupBy("a").agg(F.sum("voters").alias("size"))
    # A set has many pairs, so even a small table of sets is work for all tasks.
    tasks = int(v.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    one = groups.repartition(tasks, "sets").select(F.posexplode("sets").alias("i", "a"), "sets", "voters")
    later = F.slice("sets", F.col("i") + 2, F.size("sets"))
    shared = one.select("a", F.explode(later).alias("b"), "voters").groupBy("a", "b").agg(F.sum("voters").alias("shared"))
    known = sizes.join(_names(v.sparkSession, named), F.col("a") == F.col("place")).select("place", "name", "size")
    side = lambda x: known.select(F.col("place").alias(x), F.col("name").alias(f"name_{x}"), F.col("size").alias(f"size_{x}"))
    return (shared.join(side("a"), "a").join(side("b"), "b")
            .select(F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b"), "shared",
                    (F.col("shared") * 100.0 / F.least("size_a", "size_b")).alias("shared_pct")))


# The overview of a universe's report: label -> flag of the voters to count; households come from their keys.
OVERVIEW = {"Total Voters": None, "Total Households": None, "With Email": "has_email", "With Landline": "has_landline",
            "With Mobile": "has_mobile"}


def universe_reports(v: DataFrame, named: dict) -> DataFrame:
    """(name, section, label, value, position): overview, party, gender and age breakdown of several universes.

    Canvass filters are left out, as in :func:`count_universes`.  Households meet
    before anything is repeated for each universe, so that only counts leave a task."""
    named = by_area(named)
    names = _names(v.sparkSession, named)
    flags = {label: f for label, f in OVERVIEW.items() if f}
    parts = {"Party": F.col("party_group"), "Gender": F.col("gender_group"), "Age": age_band(F.col("age_num"))[0],
             **{label: F.col(f).cast("string") for label, f in flags.items()}}
    homes = active(v).repartition(F.coalesce("household_key", "voter_id")).sortWithinPartitions("household_key")
    members = universe_members(homes, named, follow_up=False).select("sets", "household_key", *(c.alias(x) for x, c in parts.items()))
    counts = cut_lineage(members.mapInArrow(tallies(len(named), list(parts)), "place int, section string, label string, n long")
                         .groupBy("place", "section", "label").agg(F.sum("n").alias("n")))
    total = lambda test: F.sum(F.when(test, F.col("n")))
    totals = counts.groupBy("place").agg(
        total(F.col("section") == "Party").alias("Total Voters"), total(F.col("section") == "household_key").alias("Total Households"),
        *(total((F.col("section") == label) & (F.col("label") == "true")).alias(label) for label in flags))
    found = names.join(totals, "place", "left")
    overview = found.select("place", F.lit("Overview").alias("section"), F.inline(F.array(*(
        F.struct(F.lit(label).alias("label"), F.coalesce(label, F.lit(0)).cast("bigint").alias("value"), F.lit(i).alias("position"))
        for i, label in enumerate(OVERVIEW, 1)))))
    rank = F.when(F.col("section") == "Age", F.array_position(F.array(*map(F.lit, age_band_columns())), F.col("label")))
    sections = counts.where(F.col("section").isin("Party", "Gender", "Age")).withColumn("rank", rank).withColumnRenamed("n", "value")
    place = F.row_number().over(Window.partitionBy("place", "section").orderBy("rank", F.desc("value"), "label"))
    return (overview.union(sections.select("place", "section", "label", "value", place.alias("position")))
            .join(names, "place").select("name", "section", "label", "value", "position"))
