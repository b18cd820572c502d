"""Shared fragments of the reference SQL statements (DuckDB dialect) that state, independently of
the Spark code, what several jobs return. Each job's full statement sits beside its code.

Tables are referred to by their names (vehicle, gps, traffic, weather, emergency, feed_messages,
journey_steps); timestamps there are instants, and every bucket is taken in UTC.
"""


def lat_sql(loc: str) -> str:
    """Latitude of a `[lat, lon]` text, NULL unless it is an array of exactly two numbers."""
    return _coord(loc, 0)


def lon_sql(loc: str) -> str:
    return _coord(loc, 1)


def _coord(loc: str, i: int) -> str:
    num = "('DOUBLE', 'BIGINT', 'UBIGINT')"
    return (f"(CASE WHEN json_valid({loc}) AND json_type({loc}) = 'ARRAY' AND json_array_length({loc}) = 2 "
            f"AND json_type({loc}, '$[0]') IN {num} AND json_type({loc}, '$[1]') IN {num} "
            f"THEN CAST(json_extract_string({loc}, '$[{i}]') AS DOUBLE) END)")


def zone_sql(coord: str) -> str:
    """0.1-degree grid index of a coordinate."""
    return f"CAST(floor(round({coord} * 1000000) / 100000) AS BIGINT)"


def utc_sql(ts: str) -> str:
    """The UTC wall-clock time of an instant."""
    return f"timezone('UTC', {ts})"


def hour_sql(ts: str) -> str:
    return f"date_trunc('hour', {utc_sql(ts)})"


def date_sql(ts: str) -> str:
    return f"CAST({utc_sql(ts)} AS DATE)"


def real_incident_sql(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} <> 'None')"


def label_sql(col: str) -> str:
    """Weather condition label: trimmed, first letter upper case, rest lower case; NULL if blank."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN length({t}) > 0 THEN upper(substr({t}, 1, 1)) || lower(substr({t}, 2)) END)"


def one_row_per_tick_sql(table: str, cols: str = "*") -> str:
    """Rows of `table` with a tick key, one per tick: smallest id, NULL id last."""
    cols = "* EXCLUDE (rn__)" if cols == "*" else cols
    return (f"(SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id, timestamp "
            f"ORDER BY id ASC NULLS LAST) AS rn__ FROM {table} WHERE vehicle_id IS NOT NULL "
            f"AND timestamp IS NOT NULL) WHERE rn__ = 1)")
