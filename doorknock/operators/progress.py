"""How far a canvass has come: contacts over time, the fate of uploaded lines
and the size of the universe under every choice of the follow-up filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorknock.functions.dates import parse_date
from doorknock.functions.text import col_or_null
from doorknock.operators.canonical import canonical_voter_id

ALL = "All"
YES_NO_CHOICES = ("Yes", "No")
CONTACT_CHOICES = ("Contacted", "Not Contacted")


def _utc_day(c: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(c.cast("timestamp")) / 86400).cast("int"))


def contact_days(raw: DataFrame, clean, fields: list[str]) -> DataFrame:
    """(voter_id, day) of every result line that says anything about its voter.

    ``clean`` is the cleaning step of the sheet.  The day is the canvass date,
    or the day of the upload if that is missing or unreadable."""
    day = F.coalesce(parse_date(col_or_null("canvass_date", raw.columns)), _utc_day(F.col("uploaded_at")))
    # The cleaning step keeps three order columns; the day travels as one of them.
    lines = clean(raw.withColumn("uploaded_at", day))
    return lines.where(F.concat(*fields) != "").select("voter_id", F.col("uploaded_at").alias("day"))


def progress_by_day(v: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per county and day: voters first contacted, the running total and its share of the county."""
    first = contacts.groupBy("voter_id").agg(F.min("day").alias("day"))
    days = (v.select("voter_id", "county").join(first, "voter_id", "left")
            .groupBy("county", "day").agg(F.count("*").alias("new_contacts")))
    so_far = Window.partitionBy("county").orderBy(F.col("day").asc_nulls_last())
    return (days.withColumn("total_contacts", F.sum("new_contacts").over(so_far))
            .withColumn("_all", F.sum("new_contacts").over(Window.partitionBy("county")))
            .where("day is not null")
            .select("county", "day", "new_contacts", "total_contacts",
                    (F.col("total_contacts") * 100.0 / F.col("_all")).alias("contacted_pct")))


def line_outcomes(raw: DataFrame, voter_ids: DataFrame) -> DataFrame:
    """Each distinct line (upload_id, line_no) of a sheet with its copies and outcome.

    no_id: no voter ID; unmatched: the ID is in no voter record; current: the
    voter's latest line; superseded: an earlier one."""
    lines = (raw.select(canonical_voter_id(F.col("pa_id_number")).alias("voter_id"), "uploaded_at", "upload_id", "line_no")
             .groupBy("upload_id", "line_no")
             .agg(F.max(F.struct("uploaded_at", "voter_id")).alias("l"), (F.count("*") - 1).alias("copies"))
             .select("upload_id", "line_no", "l.uploaded_at", F.nullif(F.col("l.voter_id"), F.lit("")).alias("voter_id"), "copies"))
    place = F.struct("uploaded_at", "upload_id", "line_no")
    latest = (lines.where("voter_id is not null").groupBy("voter_id").agg(F.max(place).alias("latest"))
              .join(voter_ids.select("voter_id").distinct().withColumn("known", F.lit(True)), "voter_id", "left"))
    return (lines.join(latest, "voter_id", "left")
            .withColumn("outcome", F.when(F.col("voter_id").isNull(), "no_id").when(F.col("known").isNull(), "unmatched")
                        .when(place.eqNullSafe(F.col("latest")), "current").otherwise("superseded"))
            .select("upload_id", "line_no", "voter_id", "copies", "outcome"))


def upload_outcomes(lines: DataFrame) -> DataFrame:
    """Lines per sheet and upload, counted by outcome."""
    return lines.groupBy("sheet", "upload_id").agg(
        F.count("*").alias("lines"), F.sum("copies").alias("copies"),
        *(F.count_if(F.col("outcome") == o).alias(o) for o in ("no_id", "unmatched", "current", "superseded")))


def follow_up_universe_sizes(flagged: DataFrame, support_levels: DataFrame) -> DataFrame:
    """Voters and households under every combination of the four follow-up filters.

    ``flagged`` holds active voters with follow-up flags, ``support_levels``
    (value) the levels on offer.  Voters are first reduced to one row per
    household and set of answers; only those rows are expanded to the choices
    that they satisfy."""
    answers = flagged.groupBy("is_contacted", "is_not_home", "is_follow_up", F.lower("support_level").alias("level"),
                              "household_key").agg(F.count("*").alias("n"))

    def either(flag: str, names) -> Column:
        return F.explode(F.array(F.lit(ALL), F.when(F.col(flag), names[0]).otherwise(names[1])))

    expanded = (answers.withColumn("contact_status", either("is_contacted", CONTACT_CHOICES))
                .withColumn("not_home", either("is_not_home", YES_NO_CHOICES))
                .withColumn("follow_up", either("is_follow_up", YES_NO_CHOICES))
                .withColumn("level", F.explode(F.array(F.lit(None).cast("string"), F.col("level")))))
    choices = ["contact_status", "not_home", "follow_up"]
    sizes = expanded.groupBy(*choices, "level").agg(
        F.sum("n").alias("voters"),
        (F.count_distinct("household_key") + F.sum(F.when(F.col("household_key").isNull(), F.col("n")).otherwise(0)))
        .alias("households"))
    offered = support_levels.select(F.col("value").alias("support_level"), F.lower("value").alias("level"))
    everything = offered.sparkSession.range(1).select(F.lit(ALL).alias("support_level"), F.lit(None).cast("string").alias("level"))
    grid = offered.union(everything)
    for name, values in zip(choices, (CONTACT_CHOICES, YES_NO_CHOICES, YES_NO_CHOICES)):
        grid = grid.withColumn(name, F.explode(F.array(*map(F.lit, (ALL, *values)))))
    sizes = sizes.select(*(F.col(c).alias(f"_{c}") for c in choices), F.col("level").alias("_level"), "voters", "households")
    same = F.col("level").eqNullSafe(F.col("_level"))
    for c in choices:
        same = same & (F.col(c) == F.col(f"_{c}"))
    return grid.join(sizes, same, "left").select(
        *choices, "support_level", F.coalesce("voters", F.lit(0)).cast("bigint").alias("voters"),
        F.coalesce("households", F.lit(0)).cast("bigint").alias("households"))


MARK_CHOICES = ("Marked", "Unmarked")
STREET_CHOICES = ["f", "a", "u", "not_home", "yard_sign"]
WALK_CHOICES = ["contacted", "follow_up", "not_home", "support_level"]


def _sizes_by_choice(listed: DataFrame, answers: dict[str, Column], levels: DataFrame | None = None) -> DataFrame:
    """Voters and addresses under every combination of filter choices.

    ``answers`` gives each voter's one answer per filter; ``levels`` (support_level,
    _level) the choices of that filter and the answers that they ask for.  Addresses are reduced to the distinct sets of answers
    found at them, so only those few sets are held against the choices."""
    names = list(answers)
    voters = listed.select("precinct", "street_group", "address_line", F.struct(*(c.alias(n) for n, c in answers.items())).alias("given"))
    address = voters.groupBy("precinct", "street_group", "address_line", "given").agg(F.count("*").alias("n"))
    at_once = (address.groupBy("precinct", "street_group", "address_line")
               .agg(F.array_sort(F.collect_list("given")).alias("together"), F.sum("n"))
               .groupBy("together").agg(F.count("*").alias("addresses")))

    def chosen(df: DataFrame) -> DataFrame:
        for n in names:
            df = df.withColumn(n, F.explode(F.array(F.lit(None).cast("string"), F.col(f"given.{n}"))))
        return df
    counts = (chosen(address.groupBy("given").agg(F.sum("n").alias("voters"))).groupBy(*names).agg(F.sum("voters").alias("voters"))
              .withColumn("addresses", F.lit(0).cast("bigint")))
    places = (chosen(at_once.select("together", "addresses", F.explode("together").alias("given"))).select("together", "addresses", *names)
              .distinct().groupBy(*names).agg(F.lit(0).cast("bigint").alias("voters"), F.sum("addresses").alias("addresses")))
    sizes = counts.union(places).groupBy(*(F.col(n).alias(f"_{n}") for n in names)).agg(
        F.sum("voters").alias("voters"), F.sum("addresses").alias("addresses"))
    grid = levels if levels is not None else listed.sparkSession.range(1)
    same = F.col("_level").eqNullSafe(F.col("_support_level")) if levels is not None else F.lit(True)
    for n in (n for n in names if n != "support_level"):
        grid = grid.withColumn(n, F.explode(F.array(*map(F.lit, (ALL, *MARK_CHOICES)))))
        same = same & F.nullif(F.col(n), F.lit(ALL)).eqNullSafe(F.col(f"_{n}"))
    return grid.join(sizes, same, "left").select(*names, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("voters", "addresses")))


def list_filter_sizes(listed: DataFrame, support_levels: DataFrame) -> DataFrame:
    """Voters and addresses of the street list under every choice of its street filters and of its walk filters.

    ``listed``: precinct, street_group, address_line and the canvass result fields;
    ``support_levels`` (value): the levels on offer."""
    levels = (support_levels.select(F.col("value").alias("support_level"), F.lower("value").alias("_level"))
              .union(listed.sparkSession.createDataFrame([(ALL, None)], "support_level string, _level string")))
    marked = lambda test: F.when(test, MARK_CHOICES[0]).otherwise(MARK_CHOICES[1])
    street = _sizes_by_choice(listed, {c: marked(F.col(c) != "") for c in STREET_CHOICES})
    walk = _sizes_by_choice(
        listed, {"contacted": marked(F.col("contacted") != ""), "follow_up": marked(F.col("follow_up") != ""),
                 "not_home": marked(F.replace(F.upper("result"), F.lit(" "), F.lit("")).isin("NOTHOME", "NH")),
                 "support_level": F.lower("support_level")}, levels)
    columns = list(dict.fromkeys(STREET_CHOICES + WALK_CHOICES))
    lists = [sizes.select(F.lit(name).alias("list"), *(F.col(c) if c in sizes.columns else F.lit(ALL).alias(c) for c in columns),
                          "voters", "addresses") for name, sizes in (("street", street), ("walk", walk))]
    order = ["list", *STREET_CHOICES, "contacted", "follow_up", "support_level", "voters", "addresses"]
    return lists[0].union(lists[1]).select(*order)


def restore_voter_ids(raw: DataFrame, voter_ids: DataFrame) -> DataFrame:
    """Distinct result lines, with the voter's own ID where the typed one had only lost or gained leading zeros.

    ``typed_id`` is the ID as typed and ``restored`` tells whether it was replaced.
    A typed ID that some voter has, or that fits several voters, stays."""
    number = lambda c: F.regexp_replace(c, "^0+", "")
    digits = F.col("voter_id").rlike("^[0-9]+$")
    known = voter_ids.select("voter_id").where(digits)
    single = (known.groupBy(number(F.col("voter_id")).alias("number")).agg(F.min("voter_id").alias("own"), F.max("voter_id").alias("other"))
              .where("own = other").select("number", "own"))
    lines = (raw.dropDuplicates(["upload_id", "line_no"]).withColumn("typed_id", F.col("pa_id_number"))
             .withColumn("voter_id", canonical_voter_id(F.col("pa_id_number"))))
    wrong = lines.select("voter_id").where(digits).distinct().join(known, "voter_id", "left_anti")
    fixes = wrong.withColumn("number", number(F.col("voter_id"))).join(single, "number").select("voter_id", "own")
    return (lines.join(fixes, "voter_id", "left").withColumn("restored", F.col("own").isNotNull())
            .withColumn("pa_id_number", F.coalesce("own", "pa_id_number")).drop("own", "voter_id"))


def restored_lines(lines: DataFrame) -> DataFrame:
    """The lines that :func:`restore_voter_ids` gave back to their voters, and whether each is now its voter's latest."""
    lines = lines.select("upload_id", "line_no", "typed_id", "restored", canonical_voter_id(F.col("pa_id_number")).alias("voter_id"),
                         F.struct("uploaded_at", "upload_id", "line_no").alias("place"))
    latest = lines.groupBy("voter_id").agg(F.max("place").alias("latest"))
    return lines.where("restored").join(latest, "voter_id").select(
        "upload_id", "line_no", "typed_id", "voter_id", (F.col("place") == F.col("latest")).alias("takes_effect"))
