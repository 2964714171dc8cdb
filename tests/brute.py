"""Plain-Python statements of the row-wise rules, used as independent expectations.

Each function handles one value (or one row) with the standard library only, written
from the rules rather than from the Spark expressions.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
from decimal import Decimal

MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july", "august",
               "september", "october", "november", "december"]
RESIDENTIAL = ["residential", "condo", "hdb", "apartment", "apt", "executive condo", "ec", "flat",
               "landed", "terrace", "bungalow", "condo-w-house", "detach-house", "apt-w-house",
               "landed-housing-group", "semid-house", "cluster-house", "terrace-house"]
COMMERCIAL = ["commercial", "recreation"]
CODES = {"CO": "condo", "AP": "apt", "LP": "landed", "FT": "flat", "BH": "bungalow", "TH": "terrace",
         "EC": "exec condo"}


def missing(x) -> bool:
    return x is None or (isinstance(x, float) and math.isnan(x))


def sha(text):
    return None if text is None else hashlib.sha256(text.encode("utf-8")).hexdigest()


def slug(text):
    if text is None:
        return None
    kept = "".join(ch for ch in text.lower() if ch.isalnum())
    return kept.ljust(64, "0")


def coord_text(x: float) -> str:
    s = repr(float(x))
    if "e" in s or "E" in s:
        s = format(Decimal(s), "f")
    if "." not in s:
        s += ".0"
    return s


def parcel_id(name, lat, lon):
    if name is not None and not missing(lat) and not missing(lon):
        return sha(name + coord_text(lat) + coord_text(lon))
    return slug(name)


def date_dmy(text):
    """Day/month/year with 1- or 2-digit day and month and a 4-digit year."""
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
    return _date(m.group(3), m.group(2), m.group(1)) if m else None


def _date(y, mo, d):
    try:
        return dt.date(int(y), int(mo), int(d))
    except ValueError:
        return None


def date_iso(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text)
    return _date(*m.groups()) if m else None


def date_long(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})", text)
    if not m or m.group(2).lower() not in MONTH_NAMES:
        return None
    return _date(m.group(3), MONTH_NAMES.index(m.group(2).lower()) + 1, m.group(1))


def date_inferred(text):
    for parse in (date_dmy, date_iso, date_long):
        d = parse(text)
        if d is not None:
            return d
    return None


def month_key(d):
    return None if d is None else d.year * 100 + d.month


def yyyymmdd(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    s = str(int(value))
    if not re.fullmatch(r"[0-9]{8}", s):
        return None
    return _date(s[:4], s[4:6], s[6:])


def days_between(a, b):
    if a is None or b is None:
        return None
    return float((a - b).days)


def sale_id(name, lat, lon, date_award, area):
    month = month_key(date_dmy(date_award))
    pid = parcel_id(name, lat, lon)
    hashed = name is not None and not missing(lat) and not missing(lon)
    if hashed and month is not None and not missing(area):
        return sha(pid + str(month))
    return slug(name)


def reduce_space(text):
    if text is None:
        return None
    return re.sub(" {2,}", " ", text).strip()


LITERAL = re.compile(r"\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*")


def numbers(text, decimal=False, sep=None):
    if text is None:
        return None
    if LITERAL.fullmatch(text):
        return [float(text)]
    if sep:
        text = text.replace(sep, "")
    pattern = r"[0-9]*\.?[0-9]+" if decimal else r"[0-9]+"
    return [float(x) for x in re.findall(pattern, text)]


def joined_number(text):
    if text is None:
        return None
    if LITERAL.fullmatch(text):
        return [float(text)]
    digits = "".join(re.findall(r"[0-9]+", text))
    return [float(digits)] if digits else []


def numbers_at(text, positions):
    nums = numbers(text)
    if nums is None or LITERAL.fullmatch(text):
        return nums
    return [nums[p - 1] for p in sorted(set(positions)) if 1 <= p <= len(nums)]


def bracketed(text):
    return None if text is None else re.findall(r"\((.*?)\)", text)


def no_brackets(text):
    return None if text is None else text.replace("(", "").replace(")", "")


def no_groups(text):
    return None if text is None else re.sub(r" ?\(.*?\) ?", "", text)


def gfa_gpr(nums):
    if nums is None or len(nums) not in (1, 2):
        return (None, None)
    if len(nums) == 2:
        return (nums[0], nums[1])
    return (nums[0], None) if nums[0] > 200 else (None, nums[0])


def _has(text, words):
    return any(w in text for w in words)


def land_use_group(text):
    if text is None or text == "":
        return None
    low = text.lower()
    r, c = _has(low, RESIDENTIAL), _has(low, COMMERCIAL)
    if (r and c) or "mix" in low or "white" in low:
        return "mixed"
    return "residential" if r else "commercial" if c else "others"


def project_group(text):
    if text is None or text == "":
        return None
    letters = "".join(ch for ch in text if ch.isalpha())
    if letters[:2] in CODES:
        return CODES[letters[:2]]
    low = letters.lower()
    r, c = _has(low, RESIDENTIAL), _has(low, COMMERCIAL)
    if (r and c) or "mix" in low or "white" in low:
        return "mixed"
    if r:
        return "condo"
    if c:
        return "commercial"
    return "hotel" if "hotel" in low else "others"


def balance(area, gpr, gfa):
    area, gpr, gfa = (None if missing(x) else float(x) for x in (area, gpr, gfa))

    def gone(x):
        return x is None or x == 0

    def div(a, b):
        return None if a is None or b is None or b == 0 else a / b

    if gone(gfa):
        gfa = None if area is None or gpr is None else area * gpr
    if gone(gpr):
        gpr = div(gfa, area)
    if gone(area):
        area = div(gfa, gpr)
    return area, gpr, gfa


def table_rows(text):
    """Rows of the ruled tables of one page: (table_no, row_no, cells)."""
    out, table_no, in_table, row_no, has_rows = [], 0, False, 0, False
    for line in (text or "").split("\n"):
        stripped = line.lstrip(" ")
        if stripped[:1] in ("|", "+"):
            if not in_table:
                in_table, row_no, has_rows = True, 0, False
            if stripped[0] == "|":
                body = line.strip(" ")
                body = body[1:] if body.startswith("|") else body
                body = body[:-1] if body.endswith("|") else body
                out.append((table_no, row_no, [c.strip(" ") for c in body.split("|")]))
                row_no += 1
                has_rows = True
        elif in_table:
            in_table = False
            table_no += 1 if has_rows else 0
    return out


def title(text):
    out, prev_letter = [], False
    for ch in text:
        out.append(ch.lower() if prev_letter else ch.upper())
        prev_letter = ch.isalpha()
    return "".join(out)


def split_score(cells):
    if len(cells) == 0:
        return None
    return sum(1 for c in cells if c == "") / len(cells)


def join_cells(a, b):
    width = max(len(a), len(b))
    a = list(a) + [None] * (width - len(a))
    b = list(b) + [None] * (width - len(b))
    return [(x or "") + (y or "") for x, y in zip(a, b)]
