"""JSON access over landed response bodies, using Spark's VARIANT type.

Malformed text gives NULL instead of failing the job. VARIANT keeps the JSON type of every value, so a
number can be told from a string (``"12.5"``, ``"NaN"``), an absent key from
an explicit ``null``, and an object from other values.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


# Strict RFC 8259 reading: no single quotes, no NaN/Infinity tokens.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_with(body: Column | str, fields_ddl: str) -> tuple[Column, Column]:
    """Read only ``fields_ddl`` (VARIANT leaves keep JSON types) from one JSON object.

    Returns ``(parsed struct, ok)``. ``ok`` is true when the whole text is one
    valid JSON object. The parser stops after the first value it is asked for,
    so the text is read once as the only element of an array and once as the
    only field of an object: text after the object breaks at least one of them.
    Fields that aren't asked for are checked but never materialised.
    """
    b = F.col(body) if isinstance(body, str) else body
    element = F.from_json(F.concat(F.lit("["), b, F.lit("]")), f"array<struct<{fields_ddl}>>", STRICT_JSON)
    field = F.from_json(F.concat(F.lit('{"body":'), b, F.lit("}")), "_unread string, _corrupt_record string",
                        STRICT_JSON | {"columnNameOfCorruptRecord": "_corrupt_record"})
    parsed = F.get(element, F.lit(0))
    ok = (F.ltrim(b, F.lit(" \t\r\n")).startswith("{") & (F.size(element) == 1) & parsed.isNotNull()
          & field["_corrupt_record"].isNull())
    return parsed, F.coalesce(ok, F.lit(False))


def is_json_object(body: Column | str) -> Column:
    """True when the whole text is one valid JSON object. Nothing is materialised."""
    return parse_with(body, "_unread string")[1]


def parse_object(body: Column | str) -> Column:
    """The body as VARIANT when the whole text is one JSON object, else NULL.

    Of a repeated key the last value counts, which needs the session setting
    pinned by ``session.use_utc``.
    """
    b = F.col(body) if isinstance(body, str) else body
    return F.when(is_json_object(b), F.try_parse_json(b))


def get(v: Column, path: str, type_: str | None = None) -> Column:
    """Value at a JSON path (``$.a.b``); NULL when absent or of another type."""
    return F.try_variant_get(v, path, type_ or "variant")


def json_type(v: Column) -> Column:
    """JSON type name of a VARIANT (``OBJECT<...>``, ``STRING``, ``VOID`` for null...)."""
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == F.lit("STRING"), F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(json_type(v).rlike(NUMBER_TYPES), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT<"), F.lit(False))


def is_null_or_absent(v: Column) -> Column:
    """True for an absent key (SQL NULL) or an explicit JSON null."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def string_value(v: Column) -> Column:
    """The text of a JSON string, NULL for any other value."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def number_value(v: Column) -> Column:
    """A JSON number as DOUBLE, NULL for any other value."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def object_size(v: Column) -> Column:
    """Number of keys of a JSON object, NULL for other values.

    The cast to a map succeeds only for objects; it is much cheaper than
    computing the object's full schema.
    """
    m = F.try_variant_get(v, "$", "map<string,variant>")
    return F.when(m.isNotNull(), F.size(m))
