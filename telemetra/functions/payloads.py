"""JSON payload expressions: UTF-8 and JSON checks, envelopes, typed decoding.

Everything here is a built-in Spark expression, so it runs inside the JVM and
within whole-stage code generation where Spark supports it.

Spark's JSON readers stop after the first JSON value and ignore what follows
(``{"a":1} junk`` parses). So a text is put into an object between two members, and
counts as *one* JSON value only when that object has exactly these two members.
No step recurses over the text or keeps its members, so its length, its nesting and
repeated names in it don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whitespace JSON allows around a value.
JSON_WHITESPACE = " \t\n\r"

# Parser options that keep Spark's JSON reader to standard JSON.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}

MEMBER_MAP = T.MapType(T.StringType(), T.VariantType())
TEXT_MAP = T.MapType(T.StringType(), T.StringType())

# A parse that materialises nothing: it only records whether the text is valid.
CORRUPT_FIELD = "_corrupt"
_SYNTAX_ONLY = T.StructType([T.StructField(CORRUPT_FIELD, T.StringType())])
_SYNTAX_OPTIONS = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_FIELD}

# Payload shapes, from best to worst.
OBJECT = "object"
OTHER_JSON = "other_json"
NOT_JSON = "not_json"
NOT_UTF8 = "not_utf8"

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(payload) -> Column:
    """The payload bytes as text, NULL when they are not valid UTF-8 (or NULL)."""
    return F.call_function("try_validate_utf8", _col(payload).cast("string"))


def _trimmed(text) -> Column:
    return F.btrim(_col(text), F.lit(JSON_WHITESPACE))


def member_map(text) -> Column:
    """Members of a JSON object as ``map<string,variant>`` (repeats kept), else NULL."""
    return F.from_json(_col(text), MEMBER_MAP, STRICT_JSON_OPTIONS)


def member_texts(text) -> Column:
    """Top-level members of a JSON object in order, repeats kept, as an array of key and value.

    A value is a string's content or any other value's JSON text, whatever its size and
    nesting; JSON null is NULL.
    """
    return F.map_entries(F.from_json(_col(text), TEXT_MAP, STRICT_JSON_OPTIONS))


def declared_members(text, names: list[str]) -> Column:
    """A JSON object with only the members ``names`` of one without repeated top-level names.

    Objects and arrays among them become empty, so that names repeated inside don't matter.
    """
    listed = F.concat(F.lit("["), _col(text), F.lit("]"))  # paths through an array keep a string's quotes

    def member(name: Column) -> Column:
        value = F.call_function("get_json_object", listed, F.concat(F.lit("$[*]."), name))
        short = F.when(value.startswith("{"), F.lit("{}")).when(value.startswith("["), F.lit("[]")).otherwise(value)
        return F.concat(F.lit('"'), name, F.lit('":'), short)

    members = F.filter(F.transform(F.array(*map(F.lit, names)), member), lambda m: m.isNotNull())
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


# A text that is one flat object: a single pair of braces, first and last, and
# no brackets at all. Such a text cannot hold a second value.
_FLAT_OBJECT = r"^\{[^\[\]{}]*+\}$"


def _single_value(trimmed: Column) -> Column:
    """True when the text is one JSON value with nothing after it.

    The member behind the text is named by the text's hash, which no text can hold
    of itself, so no text can bring that member along. Flat objects take a single
    regex pass instead.
    """
    last = F.xxhash64(trimmed).cast("string")
    wrapped = F.concat(F.lit('{"value":'), trimmed, F.lit(',"'), last, F.lit('":0}'))
    alone = F.json_object_keys(wrapped) == F.array(F.lit("value"), last)
    return F.when(trimmed.rlike(_FLAT_OBJECT), F.lit(True)).otherwise(F.coalesce(alone, F.lit(False)))


def trimmed(text) -> Column:
    """The text without the whitespace JSON allows around a value."""
    return _trimmed(text)


def is_single_object(trimmed_text, keys, valid) -> Column:
    """True when the text is exactly one JSON object, from cheap evidence.

    ``keys`` is ``json_object_keys`` of the text (NULL unless it starts with an
    object) and ``valid`` tells whether a strict parse of it succeeded. Only
    texts with nested brackets are read again, to rule out trailing text.
    """
    t = _col(trimmed_text)
    return F.coalesce(_col(keys).isNotNull() & _col(valid) & _single_value(t), F.lit(False))


def object_keys(trimmed_text) -> Column:
    """Top-level member names in order, repeats kept; NULL unless the text starts with an object."""
    return F.json_object_keys(_col(trimmed_text))


def strictly_valid(trimmed_text) -> Column:
    """True when a strict JSON parse of the text's first value succeeds."""
    return F.from_json(_col(trimmed_text), _SYNTAX_ONLY, _SYNTAX_OPTIONS).getField(CORRUPT_FIELD).isNull()


def is_json_object(text) -> Column:
    """True when the text is exactly one JSON object (repeated names allowed)."""
    t = _trimmed(text)
    return is_single_object(t, object_keys(t), strictly_valid(t))


def is_other_json(text) -> Column:
    """True when the text is one JSON value that is not an object."""
    t = _trimmed(text)
    member = F.concat(F.lit('{"value":'), t, F.lit("}"))
    return F.coalesce((F.length(t) > 0) & ~t.startswith("{") & strictly_valid(member) & _single_value(t), F.lit(False))


def payload_shape(payload) -> Column:
    """``object``, ``other_json``, ``not_json`` or ``not_utf8``; NULL for a NULL payload."""
    p = _col(payload)
    text = utf8_text(p)
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(text.isNull(), F.lit(NOT_UTF8))
            .when(is_json_object(text), F.lit(OBJECT))
            .when(is_other_json(text), F.lit(OTHER_JSON))
            .otherwise(F.lit(NOT_JSON)))


def is_object_payload(payload) -> Column:
    """True when the bytes are UTF-8 text holding exactly one JSON object."""
    return is_json_object(utf8_text(payload))


def _quoted(text: Column) -> Column:
    """Text as a JSON string."""
    array = F.to_json(F.array(text))
    return array.substr(F.lit(2), F.length(array) - 2)


def _last_members(text: Column) -> Column:
    """The members of an object's text as ``"name":value`` texts, the last of each name, none changed in value.

    Whether a value is a string follows from its type. Where a nested object repeats names Spark cannot tell
    types; a value is then a number, true, false, an object or array if it reads like one and doesn't stand
    in the text with quotes.
    """
    texts, values = member_texts(text), F.map_values(member_map(text))
    literal = r"^(-?[0-9].*|true|false|\{.*\}|\[.*\])$"

    def written(entry: Column, place: Column) -> Column:
        value = entry["value"]
        is_string = F.when(values.isNotNull(), F.schema_of_variant(F.get(values, place)) == "STRING").otherwise(
            ~value.rlike("(?s)" + literal) | F.contains(text, _quoted(value)))
        json = F.when(value.isNull(), F.lit("null")).when(is_string, _quoted(value)).otherwise(value)
        return F.struct(entry["key"].alias("key"), F.concat(_quoted(entry["key"]), F.lit(":"), json).alias("json"))

    members = F.transform(texts, written)
    last = F.filter(members, lambda m, i: ~F.exists(
        F.slice(members, i + 2, F.size(members)), lambda later: later["key"] == m["key"]))
    return F.transform(last, lambda m: m["json"])


def _spliced_envelope(trimmed_text, keys, topic) -> Column:
    """The envelope written by splicing member ``topic`` into the object's text.

    For an object without repeated names the payload text is kept as it is,
    with ``"topic": <path>`` inserted after the opening brace unless the object
    already has a ``topic`` member. Objects with repeated names are first written
    anew with the last value of each name.
    """
    t, k = _col(trimmed_text), _col(keys)
    path = F.to_json(F.struct(_col(topic).alias("topic")), {"ignoreNullFields": "false"})
    repeated = F.size(k) != F.size(F.array_distinct(k))
    own = F.when(repeated, F.concat(F.lit("{"), F.array_join(_last_members(t), ","), F.lit("}"))).otherwise(t)
    spliced = F.when(F.size(k) == 0, path).otherwise(
        F.concat(F.regexp_replace(path, r"\}$", ","), own.substr(F.lit(2), F.length(own))))
    return F.when(F.array_contains(k, "topic"), own).otherwise(spliced)


def envelope(payload, topic) -> Column:
    """The bridge envelope: the payload object plus member ``topic`` set to the path.

    A ``topic`` member already in the payload wins; a repeated member keeps its
    last value; every other member keeps its JSON type. NULL when the payload is
    not one UTF-8 JSON object.
    """
    t = _trimmed(utf8_text(payload))
    k = object_keys(t)
    return F.when(is_single_object(t, k, strictly_valid(t)), _spliced_envelope(t, k, topic))


def with_envelope(df, payload: str = "payload", topic: str = "topic", out: str = "envelope"):
    """``df`` plus column ``out`` (see :func:`envelope`), checking each payload once."""
    staged = df.select("*", _trimmed(utf8_text(payload)).alias("_env_t"))
    staged = staged.select("*", object_keys("_env_t").alias("_env_k"),
                           strictly_valid("_env_t").alias("_env_ok"))
    env = F.when(is_single_object("_env_t", "_env_k", "_env_ok"),
                 _spliced_envelope("_env_t", "_env_k", topic))
    return staged.select(*df.columns, env.alias(out))


def _is_absent_or_null(x: Column) -> Column:
    return x.isNull() | F.is_variant_null(x)


def member_type(x: Column) -> Column:
    """The JSON type of a member as Spark names it (``BIGINT``, ``STRING``, ...)."""
    return F.schema_of_variant(x)


def coerce_int(x: Column, ty: Column | None = None) -> Column:
    """A member as INT the way a lenient JSON reader does it.

    JSON integers in range, fractions truncated toward zero and strings holding a
    decimal integer give a value; booleans, nested values, other text and values
    outside INT range give NULL (callers flag those with :func:`int_member_ok`).
    ``ty`` is the member's :func:`member_type` when already computed.
    """
    ty = member_type(x) if ty is None else ty
    as_text = F.variant_get(x, "$", "string")
    return (F.when(_is_absent_or_null(x), F.lit(None).cast("int"))
            .when(ty == "STRING",
                  F.when(as_text.rlike(_INTEGER_TEXT), F.try_variant_get(x, "$", "int")))
            .when(ty.rlike(_NUMERIC_TYPE), F.try_variant_get(x, "$", "int")))


def strict_int(x: Column, ty: Column | None = None) -> Column:
    """A member as INT only when it is a JSON integer within INT range."""
    ty = member_type(x) if ty is None else ty
    return (F.when(_is_absent_or_null(x), F.lit(None).cast("int"))
            .when(ty.rlike(_INTEGER_TYPE), F.try_variant_get(x, "$", "int")))


def int_member_ok(x: Column, value: Column) -> Column:
    """True when a member is absent, null, or converted to a value."""
    return _is_absent_or_null(x) | value.isNotNull()
