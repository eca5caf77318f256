"""JSON parsing and serialization, strict about syntax but tolerant of schema mismatches."""

from collections.abc import Mapping

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def _parse_strict(text: str, sql_type: str, result_expr: str) -> str:
    """Evaluate ``result_expr`` with the parsed text as ``frame[0]``, or return null if malformed.

    ``from_json`` ignores anything after the first value, so the text is wrapped as ``[text, null]``
    to detect trailing content. Text that might close this wrapper itself is also parsed in a longer
    wrapper, since it cannot spoof both. ``transform`` only binds the parsed value to a name, so
    that it is parsed once.
    """
    wrapped = f"from_json(concat('[', {text}, ',null]'), 'array<{sql_type}>', {_STRICT_JSON_OPTIONS})"
    padded = f"from_json(concat('[', {text}, ',0,0]'), 'array<string>', {_STRICT_JSON_OPTIONS})"
    ambiguous = rf"contains({text}, 'null') AND {text} RLIKE r'null\s*]'"
    is_valid = f"size(frame) = 2 AND get(frame, 1) IS NULL AND if({ambiguous}, size({padded}) = 3, true)"
    return (
        f"transform(array({wrapped}), frame -> if({is_valid}, {result_expr}, NULL))[0]"
    )


def is_well_formed(text: str) -> str:
    """Check whether ``text`` is exactly one JSON value. The result is never null."""
    return f"coalesce({_parse_strict(text, 'string', 'true')}, false)"


def parse(text: str, sql_type: str, key: str | None = None) -> str:
    """Parse ``text``, or its top-level ``key``, as ``sql_type``.

    Returns null for malformed JSON or a schema mismatch.
    """
    if key is None:
        return _parse_strict(text, sql_type, "frame[0]")
    return _parse_strict(text, f"struct<`{key}`: {sql_type}>", f"frame[0].`{key}`")


def drop_earlier_key_values(text: str, key: str) -> str:
    """Reduce ``text`` to the last occurrence of its top-level ``key`` if that may be duplicated.

    The last value should take precedence, but Spark would use the last one matching the schema.
    Only arrays are needed, so a string value, which could be mistaken for one, becomes null. The
    key, made of ASCII letters, is treated as a possible duplicate if it appears twice or any of its
    letters appears as a Unicode escape.
    """
    is_string = f"schema_of_variant({parse(text, 'variant', key)}) = 'STRING'"
    deduped = f"""'{{"{key}":' || if({is_string}, NULL, {parse(text, "string", key)}) || '}}'"""
    is_repeated = f"""size(split({text}, '"{key}"', 3)) = 3"""
    code_points = "|".join(f"{ord(letter):04x}" for letter in key)
    has_escape = (
        rf"contains({text}, r'\u00') AND {text} RLIKE r'(?i)\\u({code_points})'"
    )
    return f"if({is_repeated} OR {has_escape}, {deduped}, {text})"


def parse_object_array(text: str, struct_type: str, key: str | None = None) -> str:
    """Parse a JSON array into structs, treating non-object elements as having no keys.

    A single non-object element makes Spark reject the whole array, so those rare arrays fall back
    to element-wise parsing.
    """
    strings = parse(text, "array<string>", key)
    variants = f"coalesce({parse(text, 'array<variant>', key)}, array())"
    element = (
        f"from_json(if(schema_of_variant(v) = 'STRING', NULL, t), '{struct_type}')"
    )
    fallback = f"zip_with({strings}, {variants}, (t, v) -> {element})"
    return f"coalesce({parse(text, f'array<{struct_type}>', key)}, {fallback})"


def parse_object_or_array(text: str, struct_type: str) -> str:
    """Parse like :func:`parse_object_array`, treating a single object as a one-element array."""
    singleton = _parse_strict(
        text, struct_type, "if(frame[0] IS NULL, NULL, array(frame[0]))"
    )
    return f"coalesce({parse_object_array(text, struct_type)}, {singleton})"


def to_json_object(fields: Mapping) -> str:
    """Serialize ``{key: expression or nested mapping}`` to JSON, including null fields."""
    return f"to_json({_named_struct(fields)}, map('ignoreNullFields', 'false'))"


def _named_struct(fields: Mapping) -> str:
    pairs = (
        f"'{key}', {_named_struct(value) if isinstance(value, Mapping) else value}"
        for key, value in fields.items()
    )
    return f"named_struct({', '.join(pairs)})"
