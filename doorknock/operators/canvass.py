"""Canvass results: cleaning uploaded result sheets, keeping each voter's
latest line, joining results back to voters and the follow-up measures.

The latest line per voter is found with an aggregation, not a window: the
maximum of a struct whose leading fields are (uploaded_at, upload_id,
line_no) carries the whole winning line.  Spark combines it map-side, so an
ID typed on a huge number of lines (junk IDs, a shared placeholder) is
reduced inside every task before the shuffle instead of being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorknock.functions.text import blank, col_or_null, title_case_runs, up
from doorknock.operators.canonical import canonical_voter_id

# Spellings that count as a checked box on a result sheet.
MARK_WORDS = ("X", "Y", "YES", "TRUE", "T", "1", "CHECK", "CHECKED")

STREET_FIELDS = ["f", "a", "u", "not_home", "yard_sign", "notes"]
WALK_FIELDS = ["contacted", "result", "support_level", "follow_up", "walk_notes"]
RESULT_FIELDS = STREET_FIELDS + WALK_FIELDS

SUPPORT_LEVELS = ("Strong", "Lean", "Undecided", "Oppose")


def mark(c: Column) -> Column:
    """'X' for a checked box, else ''."""
    return F.when(up(c).isin(*MARK_WORDS), F.lit("X")).otherwise(F.lit(""))


def latest_per_voter(lines: DataFrame, fields: list[str]) -> DataFrame:
    """One row per voter_id: the line last by uploaded_at, upload_id, line_no."""
    order = ["uploaded_at", "upload_id", "line_no"]
    packed = F.struct(*[F.col(c) for c in order + fields])
    best = lines.groupBy("voter_id").agg(F.max(packed).alias("_line"))
    return best.select("voter_id", *[F.col("_line")[c].alias(c) for c in fields],
                       F.col("_line")["uploaded_at"].alias("uploaded_at"))


def clean_street_lines(raw: DataFrame) -> DataFrame:
    cols = raw.columns
    return raw.select(
        canonical_voter_id(col_or_null("pa_id_number", cols)).alias("voter_id"),
        mark(col_or_null("mark_f", cols)).alias("f"), mark(col_or_null("mark_a", cols)).alias("a"),
        mark(col_or_null("mark_u", cols)).alias("u"),
        mark(col_or_null("mark_nh", cols)).alias("not_home"),
        mark(col_or_null("yard_sign", cols)).alias("yard_sign"),
        blank(col_or_null("notes", cols)).alias("notes"),
        "uploaded_at", "upload_id", "line_no",
    ).where(F.col("voter_id") != "")


def clean_walk_lines(raw: DataFrame) -> DataFrame:
    cols = raw.columns
    return raw.select(
        canonical_voter_id(col_or_null("pa_id_number", cols)).alias("voter_id"),
        mark(col_or_null("contacted", cols)).alias("contacted"),
        title_case_runs(blank(col_or_null("result", cols))).alias("result"),
        title_case_runs(blank(col_or_null("support_level", cols))).alias("support_level"),
        mark(col_or_null("follow_up", cols)).alias("follow_up"),
        blank(col_or_null("notes", cols)).alias("walk_notes"),
        "uploaded_at", "upload_id", "line_no",
    ).where(F.col("voter_id") != "")


def latest_street_results(raw: DataFrame) -> DataFrame:
    """Street results table: voter_id, f, a, u, not_home, yard_sign, notes, uploaded_at."""
    return latest_per_voter(clean_street_lines(raw), STREET_FIELDS)


def latest_walk_results(raw: DataFrame) -> DataFrame:
    """Walk results table: voter_id, contacted, result, support_level, follow_up,
    walk_notes, uploaded_at."""
    return latest_per_voter(clean_walk_lines(raw), WALK_FIELDS)


def join_results(v: DataFrame, results: DataFrame | None, fields: list[str]) -> DataFrame:
    """Left join on voter_id; unmatched (or absent) result fields become ''.

    The results table holds one row per voter_id, so the join never adds
    rows; Spark picks a broadcast or sort-merge join from the sizes, and
    adaptive execution splits a skewed voter_id on the voter side."""
    if results is None:
        return v.withColumns({f: F.lit("") for f in fields})
    r = results.select("voter_id", *fields)
    joined = v.join(r, "voter_id", "left")
    return joined.withColumns({f: F.coalesce(F.col(f), F.lit("")) for f in fields})


def with_all_results(v: DataFrame, street: DataFrame | None, walk: DataFrame | None) -> DataFrame:
    return join_results(join_results(v, street, STREET_FIELDS), walk, WALK_FIELDS)


def contacted_flag() -> Column:
    """Any of the eleven result fields is non-empty."""
    out = F.lit(False)
    for f in RESULT_FIELDS:
        out = out | (F.col(f) != "")
    return out


def not_home_flag() -> Column:
    """Not-home mark, or a result reading NOTHOME / NH once spaces are removed."""
    squeezed = F.regexp_replace(F.upper(F.col("result")), " ", "")
    return (F.col("not_home") == "X") | squeezed.isin("NOTHOME", "NH")


def support_is(level: str) -> Column:
    return F.lower(F.col("support_level")) == level.lower()


def with_follow_up_flags(joined: DataFrame) -> DataFrame:
    return joined.withColumns({
        "is_contacted": contacted_flag(),
        "is_not_home": not_home_flag(),
        "is_follow_up": F.col("follow_up") == "X",
        "is_strong": support_is("Strong"), "is_lean": support_is("Lean"),
        "is_undecided": support_is("Undecided"), "is_oppose": support_is("Oppose"),
        "is_yard_sign": F.col("yard_sign") == "X",
    })


def voters_followed_up(street: DataFrame, walk: DataFrame) -> DataFrame:
    """One row with follow-up flags per voter who has a canvass result of either kind."""
    both = street.select("voter_id", *STREET_FIELDS).join(walk.select("voter_id", *WALK_FIELDS), "voter_id", "full")
    return with_follow_up_flags(both.na.fill("", RESULT_FIELDS))


FOLLOW_UP_MEASURES = [("contacted", "is_contacted"), ("not_home", "is_not_home"),
                      ("follow_up", "is_follow_up"), ("strong", "is_strong"),
                      ("undecided", "is_undecided")]


def follow_up_stats(flagged: DataFrame) -> DataFrame:
    """Count and whole percent (half to even) of each follow-up measure."""
    aggs = [F.count("*").alias("_total")] + [F.count_if(F.col(c)).alias(m) for m, c in FOLLOW_UP_MEASURES]
    counts = flagged.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("voters"))
                    for m, _ in FOLLOW_UP_MEASURES])
    long = counts.select("_total", F.inline(arr))
    pct = F.bround(F.col("voters") * 100.0 / F.greatest(F.col("_total"), F.lit(1)), 0).cast("int")
    return long.select("measure", "voters", pct.alias("pct"))


# Follow-up call lists and the flag that puts a voter on each.  The yard-sign
# list takes everyone contacted; the sign mark itself is not required.
CAMPAIGN_PRESETS = [("Re-Knock", "is_not_home"), ("Follow-Up", "is_follow_up"),
                    ("GOTV", "is_strong"), ("Persuasion", "is_undecided"),
                    ("yard_sign", "is_contacted")]


def campaign_lists(flagged: DataFrame) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(p).alias("preset"), F.col(c).alias("_in")) for p, c in CAMPAIGN_PRESETS])
    return (flagged.select("voter_id", "county", F.inline(arr))
            .where(F.col("_in")).select("preset", "voter_id", "county"))


def precinct_support_tally(flagged: DataFrame) -> DataFrame:
    def n(c):
        return F.count_if(F.col(c)).cast("bigint")
    return flagged.groupBy("county", "precinct").agg(
        F.count("*").alias("voters"), n("is_contacted").alias("contacted"),
        n("is_not_home").alias("not_home"), n("is_strong").alias("strong"),
        n("is_lean").alias("lean"), n("is_undecided").alias("undecided"),
        n("is_oppose").alias("oppose"), n("is_yard_sign").alias("yard_signs"))
