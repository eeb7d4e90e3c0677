"""Parse and build the JSON envelope devices send.

Parsing uses ``from_json`` against a fixed schema with a corrupt-record field,
so each message is judged on its own, never by a schema inferred from its
neighbours. The reader stops where a value ends, so the message is parsed as the
first of two fields of an object: the second one is found only where nothing but
one value came before it. A message is labelled with the first reason that applies:

* ``missing_key``  payload null or empty
* ``corrupt``      not one JSON object, or a known field of the wrong JSON
                   type (quoted number, fractional temperature or time, text
                   time, non-string device id)
* ``missing_key``  no ``data`` object, or deviceId / time absent or null
* ``out_of_range`` temperature outside 32-bit signed range, or time (cut to
                   seconds) outside the years 0001 to 9999, including integers
                   too long for 64 bits
* ``kept``         otherwise; a missing temperature or location is kept as null
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermolog.functions.timefn import MAX_EPOCH_SECOND, MIN_EPOCH_SECOND
from thermolog.schemas import CORRUPT, ENVELOPE_SCHEMA, KEPT, MISSING_KEY, OUT_OF_RANGE

CORRUPT_FIELD = "_corrupt_record"
#: The field that follows the message in the object it is parsed in.
END_FIELD = "_end_of_message"


def in_object(message: T.StructType) -> T.StructType:
    """The object a message is parsed in, plus the field from_json fills with text it could not parse."""
    return T.StructType([T.StructField("message", message), T.StructField(END_FIELD, T.BooleanType()), T.StructField(CORRUPT_FIELD, T.StringType())])


PARSE_SCHEMA = in_object(ENVELOPE_SCHEMA)

#: The same envelope with temperature and time read as text: for a message the
#: typed parse rejects, it tells an integer too long for 64 bits (out of range)
#: from a value of the wrong JSON type (corrupt).
LOOSE_SCHEMA = in_object(T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("deviceId", T.StringType()),
        T.StructField("temperature", T.StringType()),
        T.StructField("location", ENVELOPE_SCHEMA["data"].dataType["location"].dataType),
        T.StructField("time", T.StringType()),
    ])),
]))

#: Strict JSON: single quotes and NaN/Infinity are not JSON, so they count as corrupt.
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
}

#: Text a non-string JSON value turns into: a number, true/false, an object or an array.
RAW_TOKEN_PATTERN = r"^(-?[0-9][0-9.eE+-]*|true|false|\{.*|\[.*)$"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def parse_whole(text: Column, schema: T.StructType) -> Column:
    """A text parsed as the first field of an object with the schema that :func:`in_object` gives."""
    whole = F.concat(F.lit('{"message":'), text, F.lit(f',"{END_FIELD}":true}}'))
    return F.from_json(whole, schema, PARSE_OPTIONS)


def parse_payload(text) -> Column:
    """Struct of a payload's ``message`` and what is needed to judge it."""
    return parse_whole(F.col(text) if isinstance(text, str) else text, PARSE_SCHEMA)


def reject_reason(text: Column, parsed: Column) -> Column:
    """``kept`` or the reason a parsed payload is unusable (see module doc)."""
    data = parsed.getField("message").getField("data")
    temperature = data.getField("temperature")
    time_ms = data.getField("time")
    # Integral division by 1000 truncates toward zero; compare in milliseconds to
    # avoid the division: a time is in range when its whole seconds are.
    low_ms = MIN_EPOCH_SECOND * 1000 - 999
    high_ms = MAX_EPOCH_SECOND * 1000 + 999
    # The reader returns a non-string device id (number, boolean, object) as
    # its raw JSON text. Only ids that look like such text need their type.
    device_id = data.getField("deviceId")
    raw_id = device_id.rlike(RAW_TOKEN_PATTERN) & (F.coalesce(_json_type(text, "deviceId"), F.lit("")) != "STRING")
    return (
        F.when(text.isNull() | (F.length(text) == 0), F.lit(MISSING_KEY))
        .when(parsed.getField(CORRUPT_FIELD).isNotNull(), _overlong_or_corrupt(text))
        .when(not_one_object(text, parsed) | (device_id.isNotNull() & raw_id), F.lit(CORRUPT))
        .when(data.isNull() | device_id.isNull() | time_ms.isNull(), F.lit(MISSING_KEY))
        .when(
            (temperature.isNotNull() & ((temperature < INT32_MIN) | (temperature > INT32_MAX)))
            | (time_ms < F.lit(low_ms))
            | (time_ms > F.lit(high_ms)),
            F.lit(OUT_OF_RANGE),
        )
        .otherwise(F.lit(KEPT))
    )


def not_one_object(text: Column, parsed: Column) -> Column:
    """Whether the text isn't one JSON object. A text that holds the closing field itself could feign it, so such texts are refused."""
    return parsed.getField("message").isNull() | parsed.getField(END_FIELD).isNull() | text.contains(f'"{END_FIELD}"')


def _json_type(text: Column, field: str) -> Column:
    """The type of a field of ``data`` in the parsed payload; null where there is none."""
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.data.{field}", "variant"))


def _overlong_or_corrupt(text: Column) -> Column:
    """Label of a message the typed parse rejected: ``out_of_range`` (or
    ``missing_key``) when the only fault is a temperature or time written as an
    integer too long for 64 bits, else ``corrupt``. Evaluated for rejected
    messages only."""
    loose = parse_whole(text, LOOSE_SCHEMA)
    data = loose.getField("message").getField("data")

    def integer_or_absent(field: str) -> Column:
        raw = data.getField(field)
        return raw.isNull() | (raw.rlike(r"^-?[0-9]+$") & (F.coalesce(_json_type(text, field), F.lit("")) != "STRING"))

    explained = (
        loose.getField(CORRUPT_FIELD).isNull()
        & ~not_one_object(text, loose)
        & integer_or_absent("temperature")
        & integer_or_absent("time")
    )
    missing = data.isNull() | data.getField("deviceId").isNull() | data.getField("time").isNull()
    return F.when(~explained, F.lit(CORRUPT)).when(missing, F.lit(MISSING_KEY)).otherwise(F.lit(OUT_OF_RANGE))


def envelope_json(device_id, temperature, latitude, longitude, time_ms) -> Column:
    """JSON text ``{"data": {deviceId, temperature, location{latitude, longitude}, time}}``.

    ``to_json`` escapes quotes, backslashes and control characters, so any id
    survives a parse; null fields are omitted, which a parse reads back as null.
    """
    location = F.when(
        latitude.isNotNull() | longitude.isNotNull(),
        F.struct(latitude.alias("latitude"), longitude.alias("longitude")),
    )
    data = F.struct(
        device_id.alias("deviceId"),
        temperature.alias("temperature"),
        location.alias("location"),
        time_ms.alias("time"),
    )
    return F.to_json(F.struct(data.alias("data")))
