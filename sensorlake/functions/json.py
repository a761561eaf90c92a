"""JSON encoding of readings and result rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.schemas import READING_COLUMNS

# Timestamps render as ISO-8601 text with an explicit offset, so the text names one instant.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def reading_payload(*cols: str) -> Column:
    """UTF-8 JSON bytes of one reading: an object with the six reading fields."""
    fields = cols or tuple(READING_COLUMNS)
    return F.encode(F.to_json(F.struct(*fields)), "UTF-8")


def sensor_key(sensor: str | Column = "sensor") -> Column:
    """Message key: the sensor name as UTF-8 bytes, null when the sensor is null."""
    c = F.col(sensor) if isinstance(sensor, str) else sensor
    return F.encode(c, "UTF-8")


def flatten_structs(df: DataFrame) -> DataFrame:
    """Replace each struct column ``s`` by top-level columns ``s_<field>``."""
    out = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "struct":
            out.extend(
                F.col(f"`{field.name}`.`{sub.name}`").alias(f"{field.name}_{sub.name}")
                for sub in field.dataType.fields
            )
        else:
            out.append(F.col(f"`{field.name}`"))
    return df.select(*out)


def to_json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row, keyed by column name, in a single ``json`` column.

    Nulls are written as JSON null rather than omitted, timestamps as ISO text
    with an offset, and nested structs are flattened into their own keys.
    """
    flat = flatten_structs(df)
    options = {"ignoreNullFields": "false", "timestampFormat": JSON_TIMESTAMP_FORMAT}
    return flat.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in flat.columns]), options).alias("json"))


# Name of the field that marks the end of a payload while it is parsed; no sender uses it.
END_MARK = "_end_of_payload"
JSON_FIELDS = T.MapType(T.StringType(), T.VariantType())


def with_json_object(df: DataFrame, text: str, schema: T.StructType | T.MapType, name: str) -> DataFrame:
    """Add ``name``: the JSON object in column ``text`` parsed with ``schema``; null for any other text.

    Spark's JSON reader ignores whatever follows an object. So the text is parsed
    as the first element of an array that an object with :data:`END_MARK` ends:
    only text that is one whole object gives exactly these two elements.

    The parse sits in a generator (``inline`` of a one-element array). The
    optimizer neither splits a generator into one parse per used field nor moves
    filters on its output below it, so every payload is decoded exactly once.
    """
    if isinstance(schema, T.StructType):
        element = T.StructType([*schema.fields, T.StructField(END_MARK, T.IntegerType())])
    else:
        element = schema
    marked = F.concat(F.lit("["), F.col(text), F.lit(f',{{"{END_MARK}":1}}]'))
    parsed = df.select("*", F.inline(F.array(F.struct(F.from_json(marked, T.ArrayType(element)).alias("_elements")))))
    first, last = F.get("_elements", F.lit(0)), F.get("_elements", F.lit(1))
    whole = (F.size("_elements") == 2) & first[END_MARK].isNull() & last[END_MARK].isNotNull()
    return parsed.withColumn(name, F.when(whole, first)).drop("_elements")


def json_kind(text: Column, field: str) -> Column:
    """The JSON type of a top-level field: ``STRING``, ``BOOLEAN``, ``BIGINT``, ``OBJECT<...>`` and so on."""
    return F.schema_of_variant(F.from_json(text, JSON_FIELDS)[field])
