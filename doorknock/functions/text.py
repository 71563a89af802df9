"""Column expressions for cleaning free text: blanks, identifiers, casing.

Every function takes and returns a :class:`pyspark.sql.Column` built from
Spark's own functions, so the cleaning runs inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII and Unicode white space.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")
# The same set as a Java regular-expression class.
WS_CLASS = (r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# Name words that stay upper case: generational suffixes.
NAME_SUFFIXES = ("JR", "SR", "II", "III", "IV", "V")


def col_or_null(name: str, columns, dtype: str = "string") -> Column:
    """The column if the table has it, else a typed NULL (absent = NULL)."""
    if name in columns:
        return F.col(name)
    return F.lit(None).cast(dtype)


def computed_once(value: Column, use) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def strip(c: Column) -> Column:
    """Remove outer white space; NULL stays NULL."""
    return F.btrim(c.cast("string"), F.lit(WHITESPACE))


def blank(c: Column) -> Column:
    """NULL -> ''; else trimmed, with nan / none (any case) -> ''."""
    return F.coalesce(F.regexp_replace(strip(c), r"^(?i:nan|none)\z", ""), F.lit(""))


def up(c: Column) -> Column:
    """Trimmed and upper-cased, NULL as ''."""
    return F.upper(F.coalesce(strip(c), F.lit("")))


def nullif_empty(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def drop_zero_fraction(c: Column) -> Column:
    """'007.00' -> '007': an all-digit value loses a dot followed by zeros."""
    return F.regexp_replace(c, r"^(\d+)\.0+$", "$1")


def id_rule(c: Column) -> Column:
    """Identifier cleaning: blank rule, then drop a '.0…' fraction."""
    return drop_zero_fraction(blank(c))


def district_rule(c: Column) -> Column:
    """District numbers: identifier rule, 'null' blank, leading zeros dropped."""
    v = id_rule(c)
    v = F.when(F.lower(v) == "null", F.lit("")).otherwise(v)
    return F.when(v.rlike(r"^\d+$"), F.regexp_replace(v, r"^0+(?=\d)", "")).otherwise(v)


def digits_only(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")


def collapse_spaces(c: Column) -> Column:
    """Blank rule, then every inner run of white space becomes one space."""
    # Most characters are plain ones, which the first test passes over quickly.
    return strip(F.regexp_replace(blank(c), f"(?=[^!-~]){WS_CLASS}+", " "))


def _cap_lambda(p: Column) -> Column:
    return F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))


# Stands, with a space, where a word continues after a capitalised part.
_JOINT = "\ue000"


def proper_case(c: Column) -> Column:
    """Proper-case every word of the blank-cleaned, space-collapsed text.

    ``initcap`` starts a capital after each space only.  So a joint and a space
    are put behind every apostrophe, and behind every hyphen of a word without
    apostrophe, and taken out again afterwards.  Generational suffixes that
    stand alone are then put back in upper case."""
    def hyphens(text: Column) -> Column:
        # A word start with no apostrophe ahead in the word, or the end of the last match in the same word.
        return F.when(F.contains(text, F.lit("-")), F.regexp_replace(
            text, r"((?:(?<![^ ])(?=[^ ']*(?: |$))|\G(?!^))[^ -]*-)", f"$1{_JOINT} ")).otherwise(text)

    def suffixes(text: Column) -> Column:
        # One look at the words tells whether any suffix is there; few texts have one.
        restored = text
        for suffix in NAME_SUFFIXES:
            restored = F.regexp_replace(restored, f"(?<![^ ]){suffix.capitalize()}(?![^ ])", suffix)
        some = "|".join(suffix.capitalize() for suffix in NAME_SUFFIXES)
        return F.when(text.rlike(f"(?:^| )(?:{some})(?: |$)"), restored).otherwise(text)

    text = computed_once(collapse_spaces(c), hyphens)
    text = F.initcap(F.replace(text, F.lit("'"), F.lit(f"'{_JOINT} ")))
    return computed_once(F.replace(text, F.lit(f"{_JOINT} "), F.lit("")), suffixes)


def capitalize(c: Column) -> Column:
    """Python-style capitalize: first character upper, the rest lower."""
    return _cap_lambda(c)


def title_case_runs(c: Column) -> Column:
    """Each run of letters starts upper-case and continues lower-case;
    other characters are kept ('NOT HOME' -> 'Not Home', 'not-home' -> 'Not-Home')."""
    lowered = F.lower(c)
    # Split into letter runs and non-letter runs, keeping both.
    parts = F.regexp_extract_all(lowered, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(F.transform(parts, _cap_lambda), "")


def slug(c: Column) -> Column:
    """Runs outside A-Z a-z 0-9 . _ - become '_'; outer '_' stripped; empty -> 'blank'."""
    s = F.regexp_replace(c, r"[^A-Za-z0-9._-]+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.when(s == "", F.lit("blank")).otherwise(s)


def join_nonempty(sep: str, *cols: Column) -> Column:
    """Join the non-empty values with ``sep`` (empty strings are skipped)."""
    return F.array_join(F.array_remove(F.array(*cols), ""), sep)
