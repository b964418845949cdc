"""Parsing of dates typed into uploaded files.

Lenient parsing (:func:`with_parsed_dates`) reads the trimmed text as the first of
day-month-year, year-month-day and month-day-year that names a real date with a
year from 1900 to 2099.  Separators may be ``/``, ``-``, ``.``, space, comma or none
(then the digits split as ``ddmmyyyy``, ``yyyymmdd``, ``mmddyyyy`` or the six-digit
forms with a two-digit year).  Months may be numbers, English names or their
three-letter abbreviations, in any case.  Two-digit years 69 to 99 are 19xx and 00
to 68 are 20xx.  Anything else is NULL.

Strict parsing (:func:`parse_date_strict`) accepts only ``d/m/yyyy`` with one- or
two-digit day and month.

Everything is a Spark column expression: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month names, January to December, and their three-letter abbreviations.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
MONTH_ABBREVIATIONS = tuple(name[:3] for name in MONTH_NAMES)

# Two-digit years from this value up are read as 19xx, below it as 20xx.
PIVOT_YEAR = 69


def _month(tok: Column) -> Column:
    numeric = F.when(tok.rlike(r"^[0-9]{1,2}$"), tok.try_cast("int"))
    by_name = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), tok)
    by_abbr = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), tok)
    named = F.when(by_name > 0, by_name).when(by_abbr > 0, by_abbr)
    return F.coalesce(numeric, named.cast("int"))


def _day(tok: Column) -> Column:
    return F.when(tok.rlike(r"^[0-9]{1,2}$"), tok.try_cast("int"))


def _year(tok: Column) -> Column:
    two = tok.try_cast("int")
    return (
        F.when(tok.rlike(r"^[0-9]{4}$"), tok.try_cast("int"))
        .when(tok.rlike(r"^[0-9]{2}$"), F.when(two >= PIVOT_YEAR, two + 1900).otherwise(two + 2000))
    )


def make_valid_date(y: Column, m: Column, d: Column, lo: int = 1900, hi: int = 2099) -> Column:
    """``make_date`` that gives NULL unless the parts name a real date in [lo, hi]."""
    month_ok = y.between(lo, hi) & m.between(1, 12)
    first = F.make_date(F.when(month_ok, y).otherwise(F.lit(2000)), F.when(month_ok, m).otherwise(F.lit(1)), F.lit(1))
    ok = month_ok & d.between(1, F.dayofmonth(F.last_day(first)))
    return F.when(ok, F.date_add(first, F.when(ok, d).otherwise(F.lit(1)) - 1))


def _parts(tok1: Column, tok2: Column, tok3: Column, s: Column, n: Column) -> dict[str, Column]:
    """Day, month and year text of the three readings (dmy, ymd, mdy) of a date."""
    three = n == 3
    eight = (n == 1) & s.rlike(r"^[0-9]{8}$")
    six = (n == 1) & s.rlike(r"^[0-9]{6}$")

    def sub(pos: int, length: int) -> Column:
        return F.substring(s, pos, length)

    def pick(tok: Column, in8: Column, in6: Column) -> Column:
        return F.when(three, tok).when(eight, in8).when(six, in6)

    return {
        # day month year: 03/04/2020, ddmmyyyy, ddmmyy
        "dmy_d": pick(tok1, sub(1, 2), sub(1, 2)),
        "dmy_m": pick(tok2, sub(3, 2), sub(3, 2)),
        "dmy_y": pick(tok3, sub(5, 4), sub(5, 2)),
        # year month day: 2020-04-03, yyyymmdd, yymmdd
        "ymd_y": pick(tok1, sub(1, 4), sub(1, 2)),
        "ymd_m": pick(tok2, sub(5, 2), sub(3, 2)),
        "ymd_d": pick(tok3, sub(7, 2), sub(5, 2)),
        # month day year: April 3, 2020, mmddyyyy, mmddyy
        "mdy_m": pick(tok1, sub(1, 2), sub(1, 2)),
        "mdy_d": pick(tok2, sub(3, 2), sub(3, 2)),
        "mdy_y": pick(tok3, sub(5, 4), sub(5, 2)),
    }


def with_parsed_dates(df: DataFrame, columns: dict[str, str], keep: Sequence[str] | None = None) -> DataFrame:
    """Add lenient parses of text columns: ``{new_name: text_column}``.

    The work is split over three projections (normalise, read the parts, build the
    dates) so that each stays a small generated expression.  ``keep`` lists the input
    columns to keep (default: all).
    """
    keep = list(df.columns if keep is None else keep)
    norm = {}
    for out, src in columns.items():
        s = F.lower(F.trim(F.col(src)))
        # Split letters from digits ("3apr2020"), then unify separators to one space.
        s = F.regexp_replace(s, r"(?<=[a-z])(?=[0-9])|(?<=[0-9])(?=[a-z])", " ")
        norm[f"_s_{out}"] = F.trim(F.regexp_replace(s, r"[/\-., ]+", " "))
    stage1 = df.select(*keep, *[c.alias(k) for k, c in norm.items()])
    parts = []
    for out in columns:
        s = F.col(f"_s_{out}")
        tok = F.split(s, " ")
        p = _parts(F.try_element_at(tok, F.lit(1)), F.try_element_at(tok, F.lit(2)), F.try_element_at(tok, F.lit(3)), s, F.size(tok))
        ints = {
            k: (_day(v) if k.endswith("_d") else _month(v) if k.endswith("_m") else _year(v)) for k, v in p.items()
        }
        parts.append(F.struct(*[v.alias(k) for k, v in ints.items()]).alias(f"_p_{out}"))
    stage2 = stage1.select(*keep, *parts)
    dates = []
    for out in columns:
        p = f"_p_{out}"
        dates.append(
            F.coalesce(
                make_valid_date(F.col(f"{p}.dmy_y"), F.col(f"{p}.dmy_m"), F.col(f"{p}.dmy_d")),
                make_valid_date(F.col(f"{p}.ymd_y"), F.col(f"{p}.ymd_m"), F.col(f"{p}.ymd_d")),
                make_valid_date(F.col(f"{p}.mdy_y"), F.col(f"{p}.mdy_m"), F.col(f"{p}.mdy_d")),
            ).alias(out)
        )
    return stage2.select(*keep, *dates)


def parse_date_strict(text: Column) -> Column:
    """Only ``d/m/yyyy`` (day and month of one or two digits) naming a real date."""
    s = F.trim(text)
    parts = F.split(s, "/")
    y, m, d = (F.try_element_at(parts, F.lit(i)).try_cast("int") for i in (3, 2, 1))
    return F.when(s.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), make_valid_date(y, m, d, 1, 9999))
