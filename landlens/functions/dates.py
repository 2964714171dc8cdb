"""Date parsing, period keys and time differences.

Parsing is strict: a value must have the expected shape (checked with a regular
expression) and be a real calendar date, otherwise the result is NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = ("january|february|march|april|may|june|july|august|september|october|november|december")
WEEKDAYS = "monday|tuesday|wednesday|thursday|friday|saturday|sunday"

# Date shapes: a guard pattern and the Spark pattern that parses a value of that shape.
DATE_FORMS = {
    "d/M/yyyy": (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    "M/d/yyyy": (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    "dd/MM/yyyy": (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
    "yyyy-M-d": (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    "d MMMM yyyy": (r"(?i)^[0-9]{1,2} (?:" + MONTHS + r") [0-9]{4}$", "d MMMM yyyy"),
    "yyyyMMdd": (r"^[0-9]{8}$", "yyyyMMdd"),
}

# Python strptime directives and their Spark equivalents for parsing (p) and printing (f).
STRFTIME = {
    "%d": (r"[0-9]{1,2}", "d", "dd"),
    "%m": (r"[0-9]{1,2}", "M", "MM"),
    "%Y": (r"[0-9]{4}", "yyyy", "yyyy"),
    "%y": (r"[0-9]{2}", "yy", "yy"),
    "%B": ("(?:" + MONTHS + ")", "MMMM", "MMMM"),
    "%b": ("(?:" + "|".join(m[:3] for m in MONTHS.split("|")) + ")", "MMM", "MMM"),
    "%H": (r"[0-9]{1,2}", "H", "HH"),
    "%I": (r"[0-9]{1,2}", "h", "hh"),
    "%p": ("(?:AM|PM)", "a", "a"),
    "%M": (r"[0-9]{1,2}", "m", "mm"),
    "%S": (r"[0-9]{1,2}", "s", "ss"),
    "%j": (r"[0-9]{1,3}", "D", "DDD"),
    "%f": (r"[0-9]{1,6}", "SSSSSS", "SSSSSS"),
    "%A": ("(?:" + WEEKDAYS + ")", "", "EEEE"),
    "%a": ("(?:" + "|".join(d[:3] for d in WEEKDAYS.split("|")) + ")", "", "E"),
}

# Length of one unit in days, for time differences.
UNIT_DAYS = {
    "W": 7.0, "D": 1.0, "h": 1 / 24, "m": 1 / 1440, "s": 1 / 86400,
    "ms": 1 / 86_400_000, "us": 1 / 86_400_000_000, "M": 30.436875, "Y": 365.2425,
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_form(c, form: str) -> Column:
    """Parse text of one shape from ``DATE_FORMS`` into a date; NULL otherwise."""
    guard, pattern = DATE_FORMS[form]
    c = _col(c)
    return F.when(c.rlike(guard), F.try_to_date(c, pattern))


def strptime_pattern(fmt: str) -> tuple[str, str, str]:
    """Translate a strptime format into (guard regex, Spark parse pattern, print pattern).

    The guard has a group for each field but weekdays, which say nothing new. The parse pattern reads
    these groups, separated by spaces. Numbers written back to back (``%Y%m%d``) can only be told
    apart at full width; others may leave out leading zeros.
    """
    tokens = re.findall(r"%[^%]|(?:[^%]|%%)+|%", fmt)
    numeric = [STRFTIME.get(t, ("",))[0].startswith("[0-9]") for t in tokens]
    guard, parse, out = "", [], ""
    for i, token in enumerate(tokens):
        if token in STRFTIME:
            shape, read, printed = STRFTIME[token]
            if numeric[i] and token != "%f" and (any(numeric[i + 1:i + 2]) or i and numeric[i - 1]):
                shape = shape.replace("{1,", "{")
            guard += f"({shape})" if read else shape
            parse += [read] * bool(read)
            out += printed
        elif token[0] == "%" and token[:2] != "%%":
            raise ValueError(f"unsupported date directive {token!r} in {fmt!r}")
        else:
            text = token.replace("%%", "%")
            guard += re.sub(r"([^\w\s])", r"\\\1", text)
            out += "'" + text.replace("'", "''") + "'"
    return f"(?i)^{guard}$", " ".join(parse), out


def parse_date(c, fmt: str) -> Column:
    """Parse text with a strptime format such as ``'%d/%m/%Y'``; NULL when it does not fit."""
    return parse_time(c, fmt).cast("date")


def parse_time(c, fmt: str) -> Column:
    """Parse text with a strptime format into a timestamp, time of day included."""
    guard, parse, _ = strptime_pattern(fmt)
    c = _col(c)
    fields = " ".join(f"${i + 1}" for i in range(len(parse.split())))
    time = F.try_to_timestamp(F.regexp_replace(c, guard, fields), F.lit(parse))
    if "%y" in fmt:  # 69 to 99 are years of the last century
        time = F.when(F.year(time) >= 2069, time - F.make_ym_interval(F.lit(100))).otherwise(time)
    return F.when(c.rlike(guard), time)


def parse_date_inferred(c, dayfirst: bool = True, yearfirst: bool = False) -> Column:
    """Parse a date whose format is inferred per value.

    Tried in order: day/month/year with one- or two-digit fields (month/day/year when
    not ``dayfirst``), then ``yyyy-M-d``, then ``d MMMM yyyy`` with an English month name
    in any case. ``yearfirst`` moves the ISO form to the front.
    """
    slash = "d/M/yyyy" if dayfirst else "M/d/yyyy"
    order = [slash, "yyyy-M-d", "d MMMM yyyy"]
    if yearfirst:
        order = ["yyyy-M-d", slash, "d MMMM yyyy"]
    return F.coalesce(*[parse_form(c, form) for form in order])


def period_key(d, unit: str = "M", as_int: bool = True) -> Column:
    """``yyyyMMdd`` for unit ``d``, ``yyyy`` for ``y``, otherwise ``yyyyMM`` (case-insensitive)."""
    d = _col(d)
    u = unit.lower()
    if u == "d":
        key = F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)
    elif u == "y":
        key = F.year(d)
    else:
        key = F.year(d) * 100 + F.month(d)
    if as_int:
        return key.cast("int")
    width = {"d": 8, "y": 4}.get(u, 6)
    return F.lpad(key.cast("string"), width, "0")


def time_index(c, fmt: str = "%d/%m/%Y", unit: str = "M", as_int: bool = True) -> Column:
    """Period key of a date given as text in format ``fmt``; NULL for bad dates."""
    return period_key(parse_date(c, fmt), unit, as_int)


def time_index_inferred(c, unit: str = "M", dayfirst: bool = True, yearfirst: bool = False,
                        as_int: bool = True) -> Column:
    """Period key of a date whose format is inferred per value."""
    return period_key(parse_date_inferred(c, dayfirst, yearfirst), unit, as_int)


def reformat_date(c, input_format: str, output_format: str = "%d/%m/%Y") -> Column:
    """Parse with one strptime format and print with another; NULL when parsing fails."""
    _, _, out = strptime_pattern(output_format)
    return F.date_format(parse_time(c, input_format), out)


def time_diff(a, b, unit: str = "D", fmt: str = "%Y%m%d") -> Column:
    """Signed, fractional ``a - b`` in ``unit``; inputs are read as text in ``fmt``.

    Units: ``W D h m s ms us``, plus ``M`` (30.436875 days) and ``Y`` (365.2425 days).
    """
    if unit not in UNIT_DAYS:
        raise ValueError(f"unknown time unit: {unit!r}")
    ta, tb = (F.unix_micros(parse_time(_col(x).cast("string"), fmt)) for x in (a, b))
    return (ta - tb) / F.lit(86_400_000_000.0) / F.lit(UNIT_DAYS[unit])


def parse_time_by_source(c, source, formats: dict[str, str], default: str) -> Column:
    """Parse text in the format of the first key of ``formats`` that ``source`` contains, else in ``default``."""
    time = parse_time(c, default)
    for part, fmt in reversed(formats.items()):
        time = F.when(_col(source).contains(part), parse_time(c, fmt)).otherwise(time)
    return time
