"""Reusable column expressions.

All helpers take and return :class:`pyspark.sql.Column` objects and use only
built-in Spark functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder spellings that do not count as a filled value (compared after
# trimming spaces and lower-casing).
UNFILLED_VALUES = ("", "null", "none", "nan", "unknown")

# Whole-value shape of a display time: yyyy-MM-dd HH:mm:ss with two-digit
# fields and nothing before or after it.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# White space that may surround a user id: space, tab, line feed, return, no-break space.
ID_SPACES = " \t\n\r\u00a0"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_trim(c: Column | str) -> Column:
    """Trim U+0020 spaces at both ends; tabs and other white space stay."""
    return F.trim(_col(c))


def normalize_category(c: Column | str, unknown: str = "unknown") -> Column:
    """NULL or blank becomes ``unknown``; otherwise trimmed and lower-cased."""
    c = _col(c)
    trimmed = plain_trim(c)
    return F.when(c.isNull() | (trimmed == ""), F.lit(unknown)).otherwise(F.lower(trimmed))


def map_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace values found in ``mapping``; other values pass through."""
    c = _col(c)
    if not mapping:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def canonical_hardware(c: Column | str, classes: Mapping[str, str]) -> Column:
    """Device class: normalize, turn every ``+`` into a space, then map synonyms.

    Nothing is trimmed after the replacement, so ``Tablet+`` gives ``"tablet "``.
    """
    spaced = F.translate(normalize_category(c), "+", " ")
    return map_values(spaced, classes)


def normalize_site(c: Column | str) -> Column:
    """Trim, lower-case and drop one leading ``www.``; NULL stays NULL, blank gives ''."""
    return F.regexp_replace(F.lower(plain_trim(c)), r"^www\.", "")


def parse_time(c: Column | str, strict: bool = False) -> tuple[Column, Column]:
    """Parse ``yyyy-MM-dd HH:mm:ss`` read in UTC into (timestamp, date).

    Only a whole value of exactly that shape naming a real date and time
    parses; anything else gives NULL in both or, if ``strict``, ends the query.  The offset is spelled out so
    the instant does not depend on the session time zone, and the date is the
    date of the text.
    """
    c = _col(c)
    shaped = c.rlike(TIME_SHAPE)
    ts = F.when(
        shaped,
        F.try_to_timestamp(F.concat(c, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssxxx")),
    )
    if strict:
        malformed = F.raise_error(F.concat(F.lit("not a time: "), c)).cast("timestamp")
        ts = F.when(c.isNotNull() & ts.isNull(), malformed).otherwise(ts)
    day = F.when(ts.isNotNull(), F.substring(c, 1, 10).cast("date"))
    return ts, day


def user_key(uid: Column | str) -> Column:
    """A user id without surrounding white space, in lower case: equal for all its spellings."""
    return F.lower(F.btrim(_col(uid), F.lit(ID_SPACES)))


def parse_date_text(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` value naming a real calendar date as a date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def is_filled(c: Column | str) -> Column:
    """True when a value says something: never NULL itself.

    Only text can be a placeholder; any number or time counts.  The type is
    known when the query is planned, so other columns pay for no text test.
    """
    c = _col(c)
    placeholder = F.lower(plain_trim(c.cast("string"))).isin(*UNFILLED_VALUES)
    return F.when(F.typeof(c) == "string", F.coalesce(~placeholder, F.lit(False))).otherwise(c.isNotNull())


def completeness_score(columns: Iterable[Column | str]) -> Column:
    """Number of filled values among ``columns`` (an int; 0 for none)."""
    return sum((is_filled(c).cast("int") for c in columns), F.lit(0))
