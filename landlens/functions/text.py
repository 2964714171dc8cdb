"""Text clean-up, id and number-parsing column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as whitespace, as a Java regex class.
WHITESPACE = r"[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
# The same characters one by one.
SPACES = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B)))
          + "\u2028\u2029\u202f\u205f\u3000")

# A whole text that reads as one decimal number: optional sign, ASCII digits with an
# optional point, optional exponent, surrounding whitespace allowed.
DECIMAL_LITERAL = (r"^" + WHITESPACE + r"*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
                   + WHITESPACE + r"*$")

INTEGER_PATTERN = r"[0-9]+"
DECIMAL_PATTERN = r"[0-9]*\.?[0-9]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove whitespace (Unicode, tabs and newlines included) from both ends."""
    return F.btrim(_col(c), F.lit(SPACES))


def reduce_space(c) -> Column:
    """Collapse runs of spaces into one and strip whitespace from both ends.

    Inner tabs and newlines stay; NULL stays NULL.
    """
    return strip_whitespace(F.regexp_replace(_col(c), " {2,}", " "))


def extract_bracketed(c) -> Column:
    """Contents of each ``(...)`` group, shortest match, no nesting, within one line."""
    return F.regexp_extract_all(_col(c), F.lit(r"(?d)\((.*?)\)"), 1)


def remove_brackets(c, remove_content: bool = False) -> Column:
    """Delete parentheses, or each whole group with one optional space on either side."""
    if remove_content:
        return F.regexp_replace(_col(c), r"(?d) ?\(.*?\) ?", "")
    return F.translate(_col(c), "()", "")


def hash_id(c) -> Column:
    """Lower-case hexadecimal SHA-256 of the UTF-8 text; NULL for NULL."""
    return F.sha2(_col(c), 256)


def slug_id(c, width: int = 64) -> Column:
    """Readable id: lower-cased letters and digits only, right-padded with ``0``.

    Never truncates, so the length is ``max(width, kept characters)``.
    """
    kept = F.regexp_replace(F.lower(_col(c)), r"[^\p{L}\p{N}]", "")
    return F.rpad(kept, F.greatest(F.length(kept), F.lit(width)), F.lit("0"))


def title_case(c) -> Column:
    """Upper-case each letter that follows a non-letter and lower-case the others."""
    pieces = F.split(_col(c), r"(?<=\P{L})(?=\p{L})", -1)
    cased = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                  F.lower(F.substring(p, 2, 1 << 30))))
    return F.array_join(cased, "")


def is_decimal_literal(c) -> Column:
    return _col(c).rlike(DECIMAL_LITERAL)


def _literal_value(c) -> Column:
    return F.regexp_replace(_col(c), f"^{WHITESPACE}+|{WHITESPACE}+$", "").try_cast("double")


def _matches(c, decimal: bool, between_spaces: bool) -> Column:
    pattern = DECIMAL_PATTERN if decimal else INTEGER_PATTERN
    if between_spaces:
        pattern = r"\b" + pattern + r"\b"
    found = F.regexp_extract_all(_col(c), F.lit(pattern), 0)
    return F.transform(found, lambda s: s.try_cast("double"))


def extract_numbers(c, decimal: bool = False, between_spaces: bool = False,
                    ignore_sep: str | None = None, keep: str | None = None) -> Column:
    """Numbers found in a text, as ``array<double>``.

    A text that is wholly a decimal literal gives ``[its value]`` whatever the options.
    Otherwise every unsigned run of ASCII digits is returned, or with ``decimal`` every
    run of digits with at most one point that ends in a digit. ``between_spaces`` adds
    word boundaries. ``ignore_sep`` deletes that separator before matching; ``'any'``
    concatenates all matches into one number instead (empty when that is not a number).
    ``keep`` selects 1-based positions such as ``'1,3'``, where ``-`` also separates
    positions; positions out of range are ignored. No match gives ``[]``; NULL gives NULL.
    """
    c = _col(c)
    if ignore_sep == "any":
        joined = F.array_join(F.regexp_extract_all(c, F.lit(DECIMAL_PATTERN if decimal else INTEGER_PATTERN), 0), "")
        value = joined.try_cast("double")
        nums = F.when(joined == "", F.array().cast("array<double>")).otherwise(
            F.when(value.isNull(), F.array().cast("array<double>")).otherwise(F.array(value)))
    else:
        text = F.replace(c, F.lit(ignore_sep), F.lit("")) if ignore_sep else c
        nums = _matches(text, decimal, between_spaces)
        if keep:
            positions = keep_positions(keep)
            nums = F.filter(nums, lambda _x, i: (i + 1).isin(positions))
    literal = F.array(_literal_value(c))
    return F.when(c.isNull(), F.lit(None).cast("array<double>")).when(is_decimal_literal(c), literal).otherwise(nums)


def keep_positions(spec: str) -> list[int]:
    """Parse a position spec such as ``'1,3'`` or ``'1-3'`` into sorted distinct ints."""
    parts = [p.strip() for chunk in str(spec).split("-") for p in chunk.split(",")]
    try:
        return sorted({int(p) for p in parts if p})
    except ValueError as exc:
        raise ValueError(f"bad position spec: {spec!r}") from exc


def first_number(c, **options) -> Column:
    """First element of ``extract_numbers``, NULL when there is none."""
    return F.get(extract_numbers(c, **options), 0)


def split_gfa_gpr(nums, threshold: float = 200.0) -> Column:
    """Classify numbers as ``struct(gfa_sqm, gpr)``.

    One number above ``threshold`` is a floor area, otherwise a plot ratio; two numbers
    are (floor area, plot ratio); anything else gives two NULLs.
    """
    nums = _col(nums)
    n = F.size(nums)
    first = F.get(nums, 0)
    null = F.lit(None).cast("double")
    gfa = F.when(n == 1, F.when(first > threshold, first)).when(n == 2, first).otherwise(null)
    gpr = F.when(n == 1, F.when(first <= threshold, first)).when(n == 2, F.get(nums, 1)).otherwise(null)
    return F.struct(gfa.alias("gfa_sqm"), gpr.alias("gpr"))


def double_text(c) -> Column:
    """Shortest decimal text of a double that reads back as the same value.

    Always has a digit after the point and never an exponent (``1.3``, ``0.0``,
    ``0.0001``, ``0.00001``); infinities read ``inf`` and ``-inf``; NULL gives NULL.

    Spark's own text of a double carries its significant digits; in plain notation with
    at most 15 of them it is already the answer. Otherwise, where it has 16 or 17 digits
    a rounding to 15 or 16 may also read back as the same value, so the shortest such
    count is used, and the value is printed in fixed notation with just enough decimals
    for that many significant digits (at least one).
    """
    c = _col(c)
    s = c.cast("string")
    mantissa = F.regexp_extract(s, r"^-?([0-9.]+)", 1)
    n = F.length(F.regexp_replace(F.regexp_replace(F.replace(mantissa, F.lit("."), F.lit("")), "^0+", ""),
                                  "0+$", ""))
    fifteen, sixteen = F.format_string("%.14e", c), F.format_string("%.15e", c)
    digits = (F.when(n <= 15, n)
               .when(fifteen.try_cast("double") == c, F.lit(15))
               .when(sixteen.try_cast("double") == c, F.lit(16))
               .otherwise(F.lit(17)))
    exponent = F.regexp_extract(F.format_string("%.16e", c), r"e([+-][0-9]+)$", 1).cast("int")
    decimals = F.greatest(digits - 1 - exponent, F.lit(1))
    fixed = F.call_function("format_string", F.concat(F.lit("%."), decimals.cast("string"), F.lit("f")), c)
    # Plain text of at most 16 characters has at most 15 significant digits and is
    # already the answer; only longer or scientific texts are printed anew.
    plain = ~s.contains("E") & (F.length(s) <= 16)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
             .when(c == F.lit(float("inf")), F.lit("inf"))
             .when(c == F.lit(float("-inf")), F.lit("-inf"))
             .when(F.isnan(c), F.lit("nan"))
             .when((c == 0) | plain, s)
             .otherwise(fixed))
