"""JSON helpers for strictly parsing single-object documents and building map literals."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or contains only JSON whitespace."""
    return ~text.rlike(r"[^ \t\r\n]")


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse the string into a struct, returning null unless it is one complete JSON object matching the schema.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the input is
    wrapped in an array and followed by a sentinel derived from its own hash. The sentinel is parsed as
    the second element only if the input contains exactly one value.
    """
    item_schema = StructType([*schema.fields, StructField("_seal", StringType())])
    envelope_schema = (
        StructType().add("items", ArrayType(item_schema)).add("_fault", StringType())
    )
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]}')
    )
    parsed = F.from_json(
        wrapped, envelope_schema, {**STRICT_JSON, "columnNameOfCorruptRecord": "_fault"}
    )

    def is_valid(envelope: Column) -> Column:
        return envelope["_fault"].isNull() & (
            F.get(envelope["items"], 1)["_seal"] == sentinel
        )

    # Filter a single-element array to validate and return the result while referencing the expensive parse only once.
    valid_envelope = F.get(F.filter(F.array(parsed), is_valid), 0)
    return F.when(F.is_valid_utf8(text), F.get(valid_envelope["items"], 0))


def is_json_object(text: Column) -> Column:
    """Check whether the string is exactly one complete JSON object, regardless of its fields."""
    return parse_json_object(text, StructType()).isNotNull()


def constant_map(entries: Mapping[str, object], value_type: str) -> Column:
    """Build a map literal of any size in a single call. Lookups scan the keys in the given order."""
    return F.from_json(F.lit(json.dumps(entries)), f"map<string, {value_type}>")
