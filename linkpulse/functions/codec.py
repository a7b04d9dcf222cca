"""The JSON position-message codec.

Decoding is permissive and never fails a job: a field that does not convert is
null while the other fields survive, and a value that is not a JSON object
gives all fields null. The rules:

* ``name`` only when it is a JSON integer in signed 32-bit range (text, a
  fraction or a larger number give null);
* ``origin``, ``destination``, ``time`` and ``link`` only when they are JSON strings;
* ``position``, ``spacing`` and ``speed`` as JSON numbers narrowed to 32-bit
  floats, integers accepted, ``NaN`` and infinite values turned into null;
* single-quoted text is not JSON, nor is an object followed by other text;
* unknown keys ignored; ``time`` parsed with the strict wire pattern.

Encoding writes exactly the eight event keys and keeps a key whose value is
null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpulse.functions.timefmt import format_wire_time, parse_wire_time
from linkpulse.schemas import EVENT_FIELDS, WIRE_EVENT

FLOAT_FIELDS = ("position", "spacing", "speed")
TEXT_FIELDS = ("origin", "destination", "time", "link")
STRICT_JSON = {"allowSingleQuotes": "false"}
_CORRUPT = "_corrupt_record"

# Spark also reads numbers, truth values, objects and lists as text. Text that could
# have been one of these is read again as a variant, which remembers its JSON type.
_MAYBE_NO_STRING = r"^([-+]?([0-9]|(INF|Infinity|NaN)$)|(true|false)$|\{|\[)"
_VARIANTS = T.StructType([T.StructField(name, T.VariantType()) for name in TEXT_FIELDS])

# Every event key read as raw text, plus Spark's corrupt-record column: with no
# typed field nothing can fail to convert, so only broken JSON is flagged.
_SYNTAX_PROBE = T.StructType(
    [T.StructField(n, T.StringType()) for n in EVENT_FIELDS] + [T.StructField(_CORRUPT, T.StringType())]
)


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; every other value, null included, is unchanged."""
    return F.when(~F.isnan(c), c)


def stands_alone(value: Column) -> Column:
    """False when other text follows the JSON object in ``value``, which Spark's parser would ignore.

    A value whose only closing brace is its last character has nothing after
    the object. Any other value is read again as the only element of an array
    and as the value of a key: no text after the object suits both.
    """
    last_is_only_brace = F.instr(value, "}") == F.length(F.rtrim(value, F.lit(" \t\r\n")))
    elements = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>", STRICT_JSON)
    under_key = F.from_json(F.concat(F.lit('{"key":'), value, F.lit("}")), "key string", STRICT_JSON)
    return F.when(last_is_only_brace, True).otherwise(
        F.coalesce((F.size(elements) == 1) & under_key["key"].isNotNull(), F.lit(False))
    )


def _json_string(value: Column, name: str, text: Column) -> Column:
    """``text``, read from the key ``name`` of ``value``, if it was a JSON string there, else null."""
    typed = F.schema_of_variant(F.from_json(value, _VARIANTS, STRICT_JSON)[name])
    # Two cases rather than an "or": only then does Spark read as a variant what needs it.
    return F.when(~text.rlike(_MAYBE_NO_STRING), text).when(typed == "STRING", text)


def decode_events(
    messages: DataFrame,
    value_col: str = "value",
    *,
    parse_time: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode JSON position messages into the eight event fields.

    ``keep`` names columns of ``messages`` to carry in front (such as the topic
    partition and offset). With ``parse_time`` the ``time`` field becomes a
    timestamp (null unless it is valid ``dd/MM/yyyy HH:mm:ss``); without it the
    text is kept as sent.
    """
    value = F.when(stands_alone(F.col(value_col)), F.col(value_col))
    staged = messages.select(*keep, value.alias("_value"))
    staged = staged.select(*keep, "_value", F.from_json("_value", WIRE_EVENT, STRICT_JSON).alias("_msg"))
    fields = []
    for name in EVENT_FIELDS:
        c = F.col("_msg." + name)
        if name in FLOAT_FIELDS:
            c = F.when(F.abs(c) < F.lit(float("inf")), c)
        elif name == "time" and parse_time:  # no other JSON type can look like a wire time
            c = parse_wire_time(c)
        elif name in TEXT_FIELDS:
            c = _json_string(F.col("_value"), name, c)
        fields.append(c.alias(name))
    return staged.select(*keep, *fields)


def syntax_probe(value: Column) -> Column:
    """Every event key of a message as raw text, plus the corrupt-record marker.

    One parse answers both ``probe_unparseable`` and ``probe_time_text``.
    """
    return F.from_json(value, _SYNTAX_PROBE, {**STRICT_JSON, "columnNameOfCorruptRecord": _CORRUPT})


def probe_unparseable(value: Column, probe: Column) -> Column:
    """True when the value is null, empty or not a complete JSON object."""
    return value.isNull() | (value == "") | probe.isNull() | probe[_CORRUPT].isNotNull() | ~stands_alone(value)


def probe_time_text(probe: Column) -> Column:
    """The ``time`` key as raw text (non-strings as their JSON text)."""
    return probe["time"]


def is_unparseable(value: Column) -> Column:
    """True when a message value is null, empty or not a complete JSON object."""
    return probe_unparseable(value, syntax_probe(value))


def encode_event(
    name: Column,
    origin: Column,
    destination: Column,
    time_text: Column,
    link: Column,
    position: Column,
    spacing: Column,
    speed: Column,
) -> Column:
    """One JSON object with exactly the eight event keys; null values keep their key."""
    payload = F.struct(
        name.alias("name"),
        origin.alias("origin"),
        destination.alias("destination"),
        time_text.alias("time"),
        link.alias("link"),
        position.alias("position"),
        spacing.alias("spacing"),
        speed.alias("speed"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})


def encode_positions(positions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Encode decoded positions (timestamp ``time``) back into wire messages.

    Stored 32-bit floats are written so that the decimal reads back to the same
    float; NaN is written as null.
    """
    value = encode_event(
        F.col("name"),
        F.col("origin"),
        F.col("destination"),
        format_wire_time(F.col("time")),
        F.col("link"),
        *(nan_to_null(F.col(c).cast("float")) for c in FLOAT_FIELDS),
    )
    return positions.select(*keep, value.alias("value"))
