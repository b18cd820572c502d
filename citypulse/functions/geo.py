"""Positions and grid zones.

A position is stored as text, normally a JSON array `[lat, lon]`. It counts as a position only
when it is a JSON array of exactly two non-NULL numbers; objects, other lengths, NULL elements,
junk and NULL give no position. Parsing uses `from_json`, never a regular expression, so the
rules are JSON's.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

#: A number that follows JSON text where it is parsed, drawn anew by every process.
END_MARK = random.SystemRandom().random()

_PAIR = "__citypulse_pair"
_POS = "__citypulse_position"


def number_pair(location: Column) -> Column:
    """The two finite numbers that the whole text is a JSON array of, or NULL.

    The text is parsed as the first of two elements, the second an array of `END_MARK`. Text after
    the first JSON value would end the outer array early or make it longer, and since no text can
    know the mark, it cannot supply the second element itself.
    """
    parsed = F.from_json(F.concat(F.lit("["), location, F.lit(f",[{END_MARK!r}]]")), "array<array<double>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    infinity = F.lit(float("inf"))

    def whole(both: Column) -> Column:
        pair = F.get(both, 0)
        return F.when((F.size(both) == 2) & (F.get(F.get(both, 1), 0) == END_MARK) & (F.size(pair) == 2)
                      & (F.abs(F.get(pair, 0)) < infinity) & (F.abs(F.get(pair, 1)) < infinity), pair)

    return F.get(F.transform(F.array(parsed), whole), 0)


def position_struct(location: Column) -> Column:
    """struct<lat double, lon double>, or NULL when `location` is not a two-number array."""
    pair = number_pair(location)
    return F.when(pair.isNotNull(), F.struct(F.get(pair, 0).alias("lat"), F.get(pair, 1).alias("lon")))


def with_position(df: DataFrame, location: str = "location", lat: str = "lat",
                  lon: str = "lon") -> DataFrame:
    """Adds `lat` and `lon` parsed from `location`, parsing each value once."""
    pair = number_pair(F.col(location))
    ok = (F.size(F.col(_PAIR)) == 2) & F.get(F.col(_PAIR), 0).isNotNull() \
        & F.get(F.col(_PAIR), 1).isNotNull()
    return (
        df.withColumn(_PAIR, pair)
        .withColumn(lat, F.when(ok, F.get(F.col(_PAIR), 0)))
        .withColumn(lon, F.when(ok, F.get(F.col(_PAIR), 1)))
        .drop(_PAIR)
    )


def positioned_rows(df: DataFrame, location: str = "location", lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Only the rows of `df` that have a position, with `lat` and `lon` added.

    The position is parsed once per row. Passing it through `explode` of a one-element array and
    filtering on the generated column stops the optimizer from pushing the NULL check below the
    parse, which would parse the text again for every reference to the position.
    """
    ok = (F.size(F.col(_PAIR)) == 2) & F.get(F.col(_PAIR), 0).isNotNull() \
        & F.get(F.col(_PAIR), 1).isNotNull()
    pos = F.when(ok, F.struct(F.get(F.col(_PAIR), 0).alias(lat), F.get(F.col(_PAIR), 1).alias(lon)))
    parsed = df.withColumn(_PAIR, number_pair(F.col(location)))
    return (parsed.select(*[F.col(c) for c in df.columns], F.explode(F.array(pos)).alias(_POS))
            .where(F.col(_POS).isNotNull())
            .select(*[F.col(c) for c in df.columns], F.col(f"{_POS}.{lat}").alias(lat),
                    F.col(f"{_POS}.{lon}").alias(lon)))


def zone_index(coordinate: Column, cell_deg: float = 0.1) -> Column:
    """Grid index of a coordinate: floor(round(x * 1e6) / (cell * 1e6)).

    Rounding to whole microdegrees first (half away from zero) makes the cell of a value that
    sits on a cell edge independent of binary floating point noise. `floor`, not truncation,
    because longitudes west of Greenwich are negative: (51.6, -0.05) is zone (516, -1).
    """
    cell_e6 = round(cell_deg * 1_000_000)
    micro = F.round(coordinate * F.lit(1_000_000.0))
    return F.floor(micro / F.lit(float(cell_e6))).cast("bigint")


def with_zone(df: DataFrame, lat: str = "lat", lon: str = "lon", cell_deg: float = 0.1,
              zone_lat: str = "zone_lat", zone_lon: str = "zone_lon") -> DataFrame:
    """Adds the grid zone of (`lat`, `lon`); NULL where there is no position."""
    return df.withColumn(zone_lat, zone_index(F.col(lat), cell_deg)).withColumn(
        zone_lon, zone_index(F.col(lon), cell_deg))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371.0 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
