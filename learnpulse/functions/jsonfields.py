"""Column expressions that read fields of a JSON message leniently.

Messages are parsed once into a VARIANT (``try_parse_json``); each field is
then read with ``try_variant_get`` and its JSON type taken from
``schema_of_variant``.  Everything stays inside Spark SQL expressions, so
decoding runs in whole-stage code generation with no Python on executors.

The coercions follow the scoring service's message reader:

* text fields take a JSON string as is, other scalars as their JSON text,
  ``null`` as the text ``'null'`` and objects or arrays as ``''``;
* integer fields take integers as is, truncate fractional numbers toward
  zero, parse numeric text and truncate it, read ``true`` as 1 and anything
  else (null, ``false``, unparseable text, containers) as 0;
* boolean fields are true for ``true``, a non-zero integer or the text
  ``'true'``, false otherwise.

An absent key always yields the caller's default instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON type names reported by schema_of_variant.
STRING = "STRING"
NULL = "VOID"
BOOLEAN = "BOOLEAN"
INTEGER = "BIGINT"

_PLAIN_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
_EXPONENT_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)[eE][+-]?\d+\s*$"


def parse_json(text: Column) -> Column:
    """Parse text holding exactly one JSON value into a VARIANT; null otherwise.

    Spark's parser stops after the first complete value and ignores what
    follows, so ``{"a":1}}`` would parse.  The text is therefore read as the
    first element of an array that ends with a marker: the array must hold the
    value and the marker and nothing else, which text with trailing tokens,
    several values or a closing bracket of its own cannot give.  The marker is a
    hash of the text, so no text can hold it.
    """
    marker = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), marker, F.lit('"]')))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    marked = F.try_variant_get(wrapped, "$[1]", "string") == marker
    return F.when(marked & F.try_variant_get(wrapped, "$[2]", "variant").isNull(), first)


def looks_like_object(text: Column) -> Column:
    """True when the first non-blank character is ``{``.

    Applied only to text that parsed as JSON, so it tells objects from
    arrays and scalars without building the full schema string.
    """
    return text.rlike(r"^[\s]*\{")


def field(doc: Column, name: str) -> Column:
    """The VARIANT value of a top-level key; SQL null when the key is absent."""
    path = "$." + name if name.isidentifier() else "$['" + name.replace("'", "\\'") + "']"
    return F.try_variant_get(doc, path, "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT value (``STRING``, ``BIGINT``, ``VOID``...)."""
    return F.schema_of_variant(value)


def _is_container(kind: Column) -> Column:
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def _is_fractional(kind: Column) -> Column:
    return kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


def _is_integral(kind: Column) -> Column:
    """Whole numbers as written: ``1.0`` has a short decimal type, integers beyond 64 bits a long one."""
    return (kind == INTEGER) | kind.rlike(r"^DECIMAL\((19|[23]\d),0\)$")


def as_text(value: Column, default: str | None, kind: Column | None = None) -> Column:
    """Lenient text read of a VARIANT value; ``default`` when absent.

    ``kind`` is the value's ``json_type`` when already computed.
    """
    kind = json_type(value) if kind is None else kind
    text = (
        F.when(kind == STRING, F.variant_get(value, "$", "string"))
        .when(kind == NULL, F.lit("null"))
        .when(_is_container(kind), F.lit(""))
        .otherwise(F.try_variant_get(value, "$", "string"))
    )
    return F.when(value.isNull(), F.lit(default)).otherwise(text)


def parse_number_text(text: Column) -> Column:
    """Numeric text truncated toward zero as a 64-bit integer, else null.

    The digits before the point are read as they stand, so nothing is rounded.
    """
    whole = F.regexp_extract(text, r"^\s*([+-]?\d*)", 1)
    plain = F.when(whole.rlike(r"\d"), whole.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    return F.when(text.rlike(_PLAIN_NUMBER), plain).when(
        text.rlike(_EXPONENT_NUMBER), text.try_cast("double").try_cast("bigint")
    )


def as_long(value: Column, default: int, true_as_one: bool = True, kind: Column | None = None) -> Column:
    """Lenient 64-bit integer read of a VARIANT value; ``default`` when absent.

    ``true_as_one`` reads the JSON literal ``true`` as 1 (focus events);
    without it every boolean reads as 0 (activity durations).
    """
    kind = json_type(value) if kind is None else kind
    number = (
        F.when(_is_integral(kind), F.try_variant_get(value, "$", "bigint"))
        .when(_is_fractional(kind), F.try_variant_get(value, "$", "bigint"))
        .when(kind == STRING, parse_number_text(F.variant_get(value, "$", "string")))
    )
    if true_as_one:
        number = number.when(kind == BOOLEAN, F.when(F.variant_get(value, "$", "boolean"), F.lit(1)).otherwise(F.lit(0)))
    return F.when(value.isNull(), F.lit(default).cast("bigint")).otherwise(
        F.coalesce(number.cast("bigint"), F.lit(0).cast("bigint"))
    )


def as_int(value: Column, default: int, kind: Column | None = None) -> Column:
    """As ``as_long``, narrowed to a 32-bit integer (0 when out of range)."""
    return F.coalesce(as_long(value, default, kind=kind).try_cast("int"), F.lit(0))


def as_flag(value: Column, default: bool = False, kind: Column | None = None) -> Column:
    """Lenient boolean read of a VARIANT value; ``default`` when absent."""
    kind = json_type(value) if kind is None else kind
    flag = (
        F.when(kind == BOOLEAN, F.variant_get(value, "$", "boolean"))
        .when(_is_integral(kind), F.try_variant_get(value, "$", "decimal(38,0)") != 0)
        .when(kind == STRING, F.variant_get(value, "$", "string") == "true")
        .otherwise(F.lit(False))
    )
    return F.when(value.isNull(), F.lit(default)).otherwise(F.coalesce(flag, F.lit(False)))


def type_check(value: Column, expected: str) -> Column:
    """Classify a field for validation: 'absent', 'null', 'wrong_type' or 'ok'.

    ``expected`` is ``"string"``, ``"integer"`` (no fraction part in the
    text) or ``"boolean"``.
    """
    kind = json_type(value)
    if expected == "string":
        good = kind == STRING
    elif expected == "integer":
        good = _is_integral(kind)
    elif expected == "boolean":
        good = kind == BOOLEAN
    else:
        raise ValueError(f"unknown expected type {expected!r}")
    return (
        F.when(value.isNull(), F.lit("absent"))
        .when(kind == NULL, F.lit("null"))
        .when(good, F.lit("ok"))
        .otherwise(F.lit("wrong_type"))
    )
