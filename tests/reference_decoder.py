"""A plain-Python decoder of feed payloads, written from the decoding rules, used as an
independent check of the Spark decode on every message of the test tables."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql.types import DoubleType, IntegerType, StringType, TimestampType

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def java_double(x: float) -> str:
    """A double in Java's Double.toString form: plain decimals between 1e-3 and 1e7 with at
    least one fraction digit, otherwise d.dddE<exp>."""
    if x != x:
        return "NaN"
    if x in (float("inf"), float("-inf")):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        r = repr(x)
        if "e" in r or "E" in r:
            r = format(Decimal(r), "f")
        return r if "." in r else r + ".0"
    sign, digits, exp = Decimal(repr(x)).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    mantissa = ds[0] + "." + (ds[1:] or "0")
    e = exp + len(digits) - 1
    return ("-" if sign else "") + mantissa + "E" + str(e)


def compact(v) -> str:
    """A JSON value written back compactly, as the decoder keeps non-text values of text fields."""
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return java_double(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, list):
        return "[" + ",".join(compact(x) for x in v) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(x) for k, x in v.items()) + "}"


def parse_time(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=v)
    if not isinstance(v, str) or not v:
        return None
    try:
        t = dt.datetime.fromisoformat(v)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def field(v, dtype):
    if v is None:
        return None
    if isinstance(dtype, StringType):
        return v if isinstance(v, str) else compact(v)
    if isinstance(dtype, DoubleType):
        if isinstance(v, bool):
            return None
        return float(v) if isinstance(v, (int, float)) else None
    if isinstance(dtype, IntegerType):
        if isinstance(v, bool) or not isinstance(v, int):
            return None
        return v if INT_MIN <= v <= INT_MAX else None
    if isinstance(dtype, TimestampType):
        return parse_time(v)
    raise TypeError(dtype)


def decode(value: bytes | None, schema) -> tuple:
    empty = tuple(None for _ in schema.fields)
    if value is None:
        return empty
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return empty
    if not isinstance(obj, dict):
        return empty
    return tuple(field(obj.get(f.name), f.dataType) for f in schema.fields)
