"""Scalar column helpers.

Each helper returns a ``Column`` built from Spark's own functions, so it stays inside
whole-stage code generation. Decimal casts round half up, as Spark's decimal cast does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "ZERO_DATETIME", "EPOCH", "DISTANCE_BANDS", "JIN",
    "as_col", "ts_lit", "composite_key", "percent_label", "days_between",
    "parse_datetime_text", "repair_zero_datetime", "zero_to_null", "empty_to_null",
    "decode_label", "distance_band", "line_weight", "great_circle_km", "reserve_units",
    "trim_spaces", "trim_blank", "month_start", "whole_json",
]

# The zero datetime a MySQL source emits for "no value", and the sentinel it becomes.
ZERO_DATETIME = "0000-00-00 00:00:00"
EPOCH = dt.datetime(1970, 1, 1, 0, 0, 0)

# Delivery distance band codes 1-5 and their labels; any other code has no label.
DISTANCE_BANDS = {1: "1km以内", 2: "1-2km", 3: "2-3km", 4: "3-4km", 5: "4km以上"}

# The sales unit jin (half a kilogram).
JIN = "斤"

DATETIME_TEXT = "yyyy-MM-dd HH:mm:ss"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value).cast("timestamp_ntz")


def composite_key(cols: Iterable[str | Column], fill: str = "1", sep: str = "-") -> Column:
    """Join ids with ``sep``, writing ``fill`` for a NULL id."""
    return F.concat_ws(sep, *[F.coalesce(as_col(c).cast("string"), F.lit(fill)) for c in cols])


def percent_label(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a percentage with two places and a % sign; NULL unless both are positive."""
    n, d = as_col(num), as_col(den)
    pct = (n.cast("decimal(20,2)") * F.lit(100) / d.cast("decimal(20,2)")).cast("decimal(20,2)")
    return F.when((n > 0) & (d > 0), F.concat(pct.cast("string"), F.lit("%")))


def days_between(end: str | Column, start: str | Column) -> Column:
    """Whole calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(as_col(end)), F.to_date(as_col(start)))


def parse_datetime_text(c: str | Column, fmt: str = DATETIME_TEXT) -> Column:
    """Parse text as a zone-less timestamp; malformed text gives NULL."""
    return F.try_to_timestamp(as_col(c), F.lit(fmt)).cast("timestamp_ntz")


def repair_zero_datetime(c: str | Column) -> Column:
    """Datetime text to a timestamp: the zero datetime becomes 1970-01-01 00:00:00, NULL stays NULL."""
    col = as_col(c)
    return F.when(col == F.lit(ZERO_DATETIME), ts_lit(EPOCH)).otherwise(parse_datetime_text(col))


def zero_to_null(c: str | Column) -> Column:
    col = as_col(c)
    return F.when(col != 0, col)


def empty_to_null(c: str | Column) -> Column:
    col = as_col(c)
    return F.when(col != F.lit(""), col)


def decode_label(c: str | Column, mapping: Mapping) -> Column:
    """``CASE`` labelling; values outside the mapping give NULL."""
    col = as_col(c)
    out = None
    for key, label in mapping.items():
        out = F.when(col == F.lit(key), F.lit(label)) if out is None else out.when(col == F.lit(key), F.lit(label))
    return out


def distance_band(c: str | Column) -> Column:
    return decode_label(c, DISTANCE_BANDS)


def line_weight(unit: str | Column, qty: str | Column, unit_weight: str | Column) -> Column:
    """Weight in kg of a delivered quantity: half the quantity for jin, else quantity times unit weight."""
    q = F.coalesce(as_col(qty), F.lit(0))
    return F.when(as_col(unit) == F.lit(JIN), q / F.lit(2)).otherwise(q * as_col(unit_weight)).cast("decimal(10,4)")


def great_circle_km(lat1, lng1, lat2, lng2, radius_km: float = 6371.0) -> Column:
    """Spherical law of cosines distance; the cosine is clamped to [-1, 1] and NULL stays NULL."""
    a1, o1, a2, o2 = (F.radians(as_col(c).cast("double")) for c in (lat1, lng1, lat2, lng2))
    cosine = F.cos(a1) * F.cos(a2) * F.cos(o2 - o1) + F.sin(a1) * F.sin(a2)
    clamped = F.when(cosine > 1, F.lit(1.0)).when(cosine < -1, F.lit(-1.0)).otherwise(cosine)
    return (F.lit(radius_km) * F.acos(clamped)).cast("decimal(9,4)")


def reserve_units(c: str | Column, n: int = 1) -> Column:
    """Take ``n`` units out of a count, floored at zero; a missing count is zero."""
    return F.greatest(F.coalesce(as_col(c), F.lit(0)) - F.lit(n), F.lit(0))


def trim_spaces(c: str | Column) -> Column:
    """Trim spaces and tabs at both ends."""
    return F.regexp_replace(as_col(c), r"^[ \t]+|[ \t]+$", "")


def trim_blank(c: str | Column) -> Column:
    """Trim all white space at both ends, the ideographic space U+3000 included."""
    return F.regexp_replace(as_col(c), r"^[\s　]+|[\s　]+$", "")


def month_start(c: str | Column) -> Column:
    return F.trunc(F.to_date(as_col(c)), "month")


def whole_json(text: str | Column, members: str) -> tuple[Column, Column]:
    """The JSON object in ``text`` with the given members, and whether the text is one object and nothing else.

    The parser stops at the end of an object. A member added after it is only reached if the
    object ends where the text does, or goes on with members of its own: so no more than the two
    members may be there.
    """
    text = F.col(text) if isinstance(text, str) else text
    schema = f"value struct<{members}>, closed int, __bad string"
    parsed = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"closed":1}')), schema,
                         {"columnNameOfCorruptRecord": "__bad"})
    count = F.size(F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit(',"closed":1}'))))
    ok = (count == 2) & parsed.isNotNull() & parsed["__bad"].isNull() & parsed["value"].isNotNull() & parsed["closed"].isNotNull()
    return parsed["value"], ok
