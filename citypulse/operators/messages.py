"""Messages: decoding payloads into feed rows, encoding rows into keyed JSON messages.

Decoding is permissive, as a feed must never stop on one bad message: a payload that is NULL or
not a single JSON object gives a row of NULLs; a missing field, or one whose value does not fit
its type, is NULL while the other fields are kept. Field names match case-sensitively and extra
fields are ignored. Timestamps are ISO-8601 text, in UTC unless they have an offset, or epoch
seconds as a JSON number, fractions included; other text is NULL. A non-text JSON value in a text column (the `[lat, lon]` array in
`location`, a numeric id) is kept as compact JSON text.

All of it is one `from_json` per message, inside a single projection, and works unchanged on
batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType, TimestampType, VariantType

from citypulse.feeds import feed_for_topic
from citypulse.functions.geo import END_MARK, number_pair

# The field that holds END_MARK where a payload is parsed.
_END = "__end"

# Options of the JSON reader used for every payload.
DECODE_OPTIONS = {"mode": "PERMISSIVE", "timeZone": "UTC", "allowSingleQuotes": "false",
                  "allowNonNumericNumbers": "false"}

# ISO-8601 dates, alone or with a time and an offset.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}"
ISO_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)"
ISO_TIME = rf"{ISO_DATE}[T ]\d{{2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?{ISO_OFFSET}?\z"

# Options of the JSON writer: ISO-8601 UTC time with six fraction digits and no zone suffix,
# NULL fields written as null.
ENCODE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def payload_to_string(messages: DataFrame, column: str = "value") -> DataFrame:
    """Keeps only the payload, as UTF-8 text; key, offset and the other envelope columns go."""
    return messages.select(F.col(column).cast("string").alias("value"))


def json_time(value: Column) -> Column:
    """The timestamp that a JSON value (a variant) states: ISO-8601 text or a number of epoch seconds."""
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    # Spark's cast reads an offset only after seconds.
    full = F.regexp_replace(text, r"^(.{10}[T ]\d{2}:\d{2})(?!:)", "$1:00")
    stated = F.when(text.rlike(ISO_DATE + r"\z"), F.concat(text, F.lit("T00:00:00Z"))).when(
        text.rlike(ISO_TIME), F.when(text.rlike(rf":.*{ISO_OFFSET}\z"), full).otherwise(F.concat(full, F.lit("Z"))))
    seconds = F.try_variant_get(value, "$", "decimal(18,6)")
    return F.when(kind == "STRING", stated.try_cast("timestamp")).when(
        kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.timestamp_seconds(seconds))


def json_decode(text: Column, schema: StructType) -> Column:
    """The payload text parsed as a struct of `schema`, NULL if it is not one JSON object.

    The text is parsed as the first of two array elements. The second holds `END_MARK`, which no
    payload can know, so text after the object shows.
    """
    is_time = {f.name: isinstance(f.dataType, TimestampType) for f in schema.fields}
    raw = StructType([StructField(f.name, VariantType() if is_time[f.name] else f.dataType) for f in schema.fields]
                     + [StructField(_END, DoubleType())])
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":{END_MARK!r}}}]')), ArrayType(raw), DECODE_OPTIONS)

    def record(both: Column) -> Column:
        first = F.get(both, 0)
        fields = [(json_time(first[name]) if time else first[name]).alias(name) for name, time in is_time.items()]
        return F.when((F.size(both) == 2) & (F.get(both, 1)[_END] == END_MARK) & first.isNotNull(), F.struct(*fields))

    return F.get(F.transform(F.array(parsed), record), 0)


def struct_flatten(df: DataFrame, column: str) -> DataFrame:
    """Promotes the fields of struct `column` to columns, in schema order."""
    return df.select(f"{column}.*")


def decode_payloads(messages: DataFrame, schema: StructType, keep: list[str] | None = None) -> DataFrame:
    """Decodes the `value` of each message with `schema`: one row per message.

    `keep` lists envelope columns to carry along in front of the decoded columns.
    """
    keep = keep or []
    decoded = messages.select(*keep, json_decode(F.col("value").cast("string"), schema).alias("__record"))
    return decoded.select(*keep, *[F.col("__record")[f.name].alias(f.name) for f in schema.fields])


def decode_by_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Decodes messages of `topic` with that feed's schema, aliased by the feed's table name.

    An unknown topic raises ValueError.
    """
    feed = feed_for_topic(topic)
    text = payload_to_string(messages)
    return struct_flatten(text.select(json_decode(F.col("value"), feed.schema).alias("data")),
                          "data").alias(feed.table)


def is_json_object(text: Column) -> Column:
    """True when the whole `text` is one JSON object; False for NULL, arrays, scalars, junk."""
    return json_decode(text, StructType([StructField("id", StringType())])).isNotNull()


def payload_fields(text: Column) -> Column:
    """Top-level field names of a payload (NULL when it is not one JSON object)."""
    return F.when(is_json_object(text), F.json_object_keys(text))


def location_json(location: Column) -> Column:
    """`location` as it goes on the wire: a two-number array is emitted as a JSON array, other
    text as a JSON string, NULL as null."""
    is_pair = number_pair(location).isNotNull()
    as_string = F.to_json(F.array(location))  # ["<escaped text>"]
    return F.when(is_pair, location).when(
        location.isNotNull(), as_string.substr(F.lit(2), F.length(as_string) - 2))


def encode_value(df: DataFrame, schema: StructType) -> Column:
    """JSON text of each row with the fields of `schema` in order; NULL fields written as null.

    `location` is written as a JSON array when it holds two numbers, so decoding the message
    gives back the stored text.
    """
    fields = []
    for f in schema.fields:
        if f.name == "location":
            fields.append(F.lit(None).cast("string").alias(f.name))
        else:
            fields.append(F.col(f.name).alias(f.name))
    base = F.to_json(F.struct(*fields), ENCODE_OPTIONS)
    if "location" not in schema.fieldNames():
        return base
    # to_json has no raw-JSON field type, so the location text is spliced in where the
    # placeholder null was written. The placeholder is the only `"location":null` in the text
    # because field names are unique and string values are escaped.
    loc = F.coalesce(location_json(F.col("location")), F.lit("null"))
    return F.replace(base, F.lit('"location":null'), F.concat(F.lit('"location":'), loc))


def json_encode_keyed(df: DataFrame, schema: StructType, key: str = "id") -> DataFrame:
    """Turns rows into `(key, value)` messages: key is the record id, value its JSON text."""
    return df.select(F.col(key).cast("string").alias("key"), encode_value(df, schema).alias("value"))
