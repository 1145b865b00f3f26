"""Typed access to JSON message payloads.

Payloads are parsed once into a VARIANT with ``try_parse_json`` (null when
the text is not valid JSON), and fields are read from the variant by path.
Reading through a variant keeps the JSON type of every value, so a job can
tell an object from a string, an integer from a digit string or a decimal,
and a missing key from an explicit ``null``; ``from_json`` with a fixed
schema would silently coerce these.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names (as printed by schema_of_variant) of JSON integers.
INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(text: Column | str) -> Column:
    """JSON text -> VARIANT, null when the text is not valid JSON."""
    return F.try_parse_json(text)


def with_parsed(df, text: str = "payload", name: str = "v", keep=None):
    """``df`` plus the parsed variant of its ``text`` column, parsed exactly once per row.

    The variant is produced by a one-element ``explode`` rather than a plain
    projection: filters on fields of the variant cannot be pushed below a
    generator, so the optimizer does not inline (and repeat) the parse into
    every filter condition.
    """
    cols = keep if keep is not None else df.columns
    return df.select(*cols, F.explode(F.array(parse(F.col(text)))).alias(name))


def with_parts(df, v: str, parts: str, name: str):
    """``df`` plus a struct of fields of the variant column ``v``, taken out in one pass over each value.

    ``parts`` is the struct's type.  A nested struct is null unless the value there is an object.
    """
    return df.select("*", F.explode(F.array(F.try_variant_get(F.col(v), "$", parts))).alias(name))


def field(v: Column, path: str) -> Column:
    """The value at ``path`` (``$.a.b``) as a variant; null when absent."""
    return F.variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """JSON type name of a scalar variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (empty objects included)."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(kind(v).isin(*INTEGER_KINDS), F.lit(False))


def is_number(v: Column) -> Column:
    k = kind(v)
    return F.coalesce(k.isin(*INTEGER_KINDS) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT"),
                      F.lit(False))


def text(v: Column) -> Column:
    """A JSON string's value; null for any other type (strict)."""
    return F.when(is_string(v), F.variant_get(v, "$", "string"))


def loose_text(v: Column) -> Column:
    """A scalar as text: strings unquoted, numbers and booleans as text."""
    return F.try_variant_get(v, "$", "string")


def integer(v: Column) -> Column:
    """A JSON integer as bigint; null for strings, decimals and other types."""
    return F.when(is_integer(v), F.try_variant_get(v, "$", "bigint"))


def integer_or_digits(v: Column) -> Column:
    """A JSON integer, or a string made only of digits, as bigint."""
    s = text(v)
    return F.when(is_integer(v), F.try_variant_get(v, "$", "bigint")).when(
        s.rlike("^[0-9]+$"), s.try_cast("bigint"))


def money(v: Column) -> Column:
    """A JSON number as decimal(16,2); null for strings and other types."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "decimal(16,2)"))


def object_map(v: Column) -> Column:
    """A JSON object as map<string, variant>; null for anything else."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def array_items(v: Column) -> Column:
    """A JSON array as array<variant>; null for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_text_map(v: Column) -> Column:
    """A JSON object as map<string, string>.

    Strings are unquoted, numbers and booleans become their text, JSON null
    becomes null, and nested objects and arrays become JSON text.
    """
    return F.try_variant_get(v, "$", "map<string,string>")


def comparable(v: Column) -> Column:
    """A JSON value as text that is equal for equal values: 12.50 equals 12.5 and no text; null for a JSON null."""
    number = F.coalesce(F.regexp_replace(F.try_variant_get(v, "$", "decimal(38,18)").cast("string"), r"\.?0+$", ""),
                        F.try_variant_get(v, "$", "double").cast("string"))
    return F.when(F.is_variant_null(v), F.lit(None).cast("string")).when(is_number(v), F.concat(F.lit("number "), number)) \
        .when(is_string(v), F.concat(F.lit("text "), text(v))).otherwise(F.to_json(v))


def blank(s: Column) -> Column:
    """True for null text or text made only of white space."""
    return s.isNull() | s.rlike(r"^\s*$")
