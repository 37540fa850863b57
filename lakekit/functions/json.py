"""JSON helpers: well-formedness tests, payload schemas and schema inference."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

# Declared schema of a pass event's payload (15 fields), as the telemetry
# analysis declares it, fields in this order.
PASS_PAYLOAD_DDL = (
    "STRUCT<clock_time: BIGINT, mid: STRING, pass_details: ARRAY<STRING>, pass_diff: DOUBLE, "
    "pass_rel_angle: DOUBLE, pass_result_details: ARRAY<STRING>, passer_attr: BIGINT, "
    "passer_char: BIGINT, power_meter: DOUBLE, receive_loc: ARRAY<DOUBLE>, receiver_char: BIGINT, "
    "start_loc: ARRAY<DOUBLE>, target_loc: ARRAY<DOUBLE>, touch_part: STRING, type: STRING>"
)


def is_json_object(col: Column) -> Column:
    """True when the text is one complete JSON object (never NULL)."""
    return F.coalesce(
        F.json_object_keys(col).isNotNull() & (F.json_array_length(F.concat(F.lit("["), col, F.lit("]"))) == 1), F.lit(False)
    )


def is_blank(col: Column) -> Column:
    """True for NULL, empty or blank-only text."""
    return col.isNull() | (F.trim(col) == F.lit(""))


def text_field(json_col: Column, field: str) -> Column:
    """The top-level ``field`` of a JSON object when it is a JSON string, else NULL."""
    v = F.from_json(json_col, f"`{field}` VARIANT").getField(field)
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), v.cast("string"))


def json_schema_of_sample(spark: SparkSession, text: str) -> str:
    """The DDL schema Spark infers from one literal JSON document (fields sorted)."""
    return spark.range(1).select(F.schema_of_json(F.lit(text))).first()[0]


def _type_name(schema: Column) -> Column:
    """A variant's schema text as a Spark type: fractions are double, mixed or missing values string."""
    names = {r"DECIMAL\(\d+, ?\d+\)": "double", "VOID|VARIANT": "string", "OBJECT": "struct"}
    for name, plain in (names | {t: t.lower() for t in ("ARRAY", "BIGINT", "BOOLEAN", "DOUBLE", "STRING")}).items():
        schema = F.regexp_replace(schema, rf"(^|<|: )(?:{name})(?=[<>,]|$)", f"$1{plain}")
    return F.regexp_replace(schema, "([:,]) ", "$1")


def variant_type(schema: str) -> DataType:
    """The type that ``schema_of_variant`` writes: fractions are double, mixed values string, missing ones void."""
    plain = {"OBJECT": "struct", "VARIANT": "string"}

    def ddl(found: re.Match) -> str:
        name, kind = found.groups()
        if name is None:
            return "double" if kind.startswith("DECIMAL") else plain.get(kind, kind)
        return name if name[0] == "`" else f"`{name}`"

    text = re.sub(r"(`(?:[^`]|``)*`|\w+(?=: ))|(DECIMAL\(\d+, ?\d+\)|\w+)", ddl, schema.replace("``: ", "`\n`: "))
    return StructType.fromDDL(f"value {text}")["value"].dataType


def json_fields(docs: DataFrame, column: str, **aggregates: Column) -> DataFrame:
    """``(field_name, data_type, ...)``: every top-level key of the JSON objects in a text column.

    The type holds the key's values in all documents, and keys that differ in case stay
    apart.  ``aggregates`` are computed per key over the documents that hold it.  One
    scan does all of it.
    """
    keys = F.explode(F.array_distinct(F.json_object_keys(column))).alias("field_name")
    held = docs.select("*", F.from_json(column, "map<string,variant>").alias("_values")).select("*", keys)
    return (held.withColumn("_value", F.try_element_at("_values", F.col("field_name"))).groupBy("field_name")
                .agg(_type_name(F.expr("schema_of_variant_agg(_value)")).alias("data_type"),
                     *[c.alias(name) for name, c in aggregates.items()]))
