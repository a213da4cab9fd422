"""Strict JSON (RFC 8259) parsing on top of Spark's parsers, which are more permissive than the standard."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventloom.functions.binding import let
from eventloom.schema import Columns, to_ddl

_CORRUPT_RECORD_COLUMN = "_fault"
_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}

# Matches a NUL-prefixed value that looks like a Java-formatted double or may contain one.
_MAYBE_REFORMATTED_PATTERN = r'\x00(?:[\[{"]|-?\d++\.\d++(?![^E\x00]))'
# Captures everything before the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = r"""\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)"""


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value of any type. Never null.

    Spark's parsers ignore trailing content after the first value. Only a single value is valid both
    as an object member's value and as the contents of an array, so the text is checked in both positions.
    Its hash follows as a sentinel member, which input that closes the object early cannot forge.
    """
    sentinel = F.xxhash64(text)

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(
            F.lit('{"text":' + prefix),
            text,
            F.lit(suffix + ',"seal":'),
            sentinel,
            F.lit("}"),
        )
        return parse_typed_fields(wrapped, {"seal": "bigint"}).eqNullSafe(
            F.struct(sentinel, F.lit(None).cast("string"))
        )

    return parses_when_wrapped("", "") & parses_when_wrapped("[", "]")


def non_object_reason(text: Column) -> Column:
    """Classify text that is not a JSON object as ``not_object`` or ``not_json``."""
    return F.when(is_json(text), "not_object").otherwise("not_json")


def parse_typed_fields(text: Column, fields: Columns) -> Column:
    """Parse the declared fields into a struct in one fast pass.

    Validate the result with ``is_valid_parse`` and post-process it with ``restore_number_literals``.
    """
    return F.from_json(
        text, to_ddl({**fields, _CORRUPT_RECORD_COLUMN: "string"}), _STRICT_JSON_OPTIONS
    )


def restore_number_literals(text: Column, parsed: Column, fields: Columns) -> Column:
    """Restore the original number literals in the string fields of a ``parse_typed_fields`` result.

    The parser round-trips fractional numbers through a double. For the few rows that may be affected,
    the string fields are re-parsed with their numbers quoted and appended to the JSON object, where
    the last occurrence of a duplicate key takes precedence.
    """
    string_fields = {
        name: data_type for name, data_type in fields.items() if data_type == "string"
    }
    if not string_fields:
        return parsed
    quoted_json = F.to_json(
        F.from_json(_quote_numbers(text), to_ddl(string_fields), _STRICT_JSON_OPTIONS)
    )
    sentinel = F.hex(F.xxhash64(text))
    restored_json = F.regexp_replace(
        quoted_json,
        F.concat(F.lit(r'\\"'), sentinel, F.lit(r'([^"\\]*)\\"|'), sentinel),
        F.lit("$1"),
    )
    merged_json = F.concat(
        F.regexp_replace(text, r"\}\s*\z", ","), F.substr(restored_json, F.lit(2))
    )
    needs_reparse = F.concat_ws(
        "\0", F.lit(""), *(parsed[name] for name in string_fields)
    ).rlike(_MAYBE_REFORMATTED_PATTERN)
    return F.when(needs_reparse, parse_typed_fields(merged_json, fields)).otherwise(
        parsed
    )


def _quote_numbers(text: Column) -> Column:
    """Convert each JSON number to a string prefixed with the hash of the whole text."""
    return F.regexp_replace(
        text,
        F.lit(_NEXT_NUMBER_PATTERN),
        F.concat(F.lit('$1"'), F.hex(F.xxhash64(text)), F.lit('$2"')),
    )


def _unquote_numbers(value: Column, text: Column) -> Column:
    """Restore the number literals in a value parsed from ``_quote_numbers(text)``."""
    return F.regexp_replace(
        value,
        F.concat(F.lit('"?'), F.hex(F.xxhash64(text)), F.lit('([^"]*)"?')),
        F.lit("$1"),
    )


def is_valid_parse(text: Column, parsed: Column) -> Column:
    """Return whether ``parse_typed_fields`` parsed exactly one object with no type mismatches."""
    return (
        F.isnotnull(parsed)
        & F.isnull(parsed[_CORRUPT_RECORD_COLUMN])
        & _has_no_trailing_content(text)
    )


def _has_no_trailing_content(text: Column) -> Column:
    """Return whether text that starts with a valid JSON object has no trailing content.

    If the only closing brace is the last byte, nothing can follow, so flat messages skip a second parse.
    """
    before_last_byte = F.substring(text.cast("binary"), 1, F.octet_length(text) - 1)
    return ~before_last_byte.cast("string").contains("}") | is_json(text)


def parse_string_fields(text: Column, names: Iterable[str]) -> Column:
    """Parse the named top-level fields into a struct, with non-strings as compact JSON. Null for a non-object."""
    fields = dict.fromkeys(names, "string")
    parsed = parse_typed_fields(text, fields)
    return let(
        parsed,
        lambda record: F.when(
            is_valid_parse(text, record), restore_number_literals(text, record, fields)
        ),
    )


def first_non_empty(fields: Column, names: Iterable[str]) -> Column:
    """Return the first named struct field that is neither null nor empty, defaulting to ``''``."""
    return F.coalesce(*(F.nullif(fields[name], F.lit("")) for name in names), F.lit(""))


def parse_json_members(text: Column) -> Column:
    """Parse the top-level members into ``array<struct<name, json_type, value>>``. Null for a non-object.

    Members are in document order, keeping only the last occurrence of a duplicate key. ``value`` holds
    the content of a string, or compact JSON for other types. This requires three parses; use
    ``parse_variant_members`` when scanning an entire log.
    """
    # Parsed as strings, "7" and 7 are indistinguishable. Adding a space after every quote keeps the JSON
    # valid and makes every string start with a space, so the first character identifies the type.
    marked_json = F.replace(text, F.lit('"'), F.lit('" '))
    members = F.zip_with(
        F.map_entries(
            F.from_json(
                _quote_numbers(text), "map<string,string>", _STRICT_JSON_OPTIONS
            )
        ),
        F.map_values(
            F.from_json(marked_json, "map<string,string>", _STRICT_JSON_OPTIONS)
        ),
        lambda entry, marked_value: F.struct(
            entry["key"].alias("name"),
            _infer_marked_json_type(marked_value).alias("json_type"),
            F.when(marked_value.startswith(" "), entry["value"])
            .otherwise(_unquote_numbers(entry["value"], text))
            .alias("value"),
        ),
    )
    return F.when(is_json(text), let(members, _deduplicate_members))


def _infer_marked_json_type(marked_value: Column) -> Column:
    return (
        F.when(F.isnull(marked_value), "null")
        .when(marked_value.startswith(" "), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _deduplicate_members(members: Column) -> Column:
    names, count = members["name"], F.size(members)
    deduplicated = let(
        F.reverse(names),
        lambda reversed_names: F.filter(
            members,
            lambda member, index: F.array_position(reversed_names, member["name"])
            == count - index,
        ),
    )
    return F.when(F.size(F.array_distinct(names)) == count, members).otherwise(
        deduplicated
    )


def parse_variant_members(text: Column) -> Column:
    """Parse the top-level members into ``map<string,variant>``, usually in one pass. Null for a non-object.

    Variants do not allow duplicate keys, so those rows fall back to ``parse_json_members``. In the
    fallback, nested objects and arrays keep their type but lose their content.
    """

    def to_map_entry(member: Column) -> Column:
        json_type = member["json_type"]
        literal = (
            F.when(json_type == "object", "{}")
            .when(json_type == "array", "[]")
            .when(json_type.isin("string", "null"), to_json_string(member["value"]))
            .otherwise(member["value"])
        )
        return F.struct(member["name"], F.try_parse_json(literal))

    fast_path = F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>")
    fallback = F.map_from_entries(F.transform(parse_json_members(text), to_map_entry))
    return F.coalesce(F.when(_has_no_trailing_content(text), fast_path), fallback)


def variant_json_type(value: Column) -> Column:
    """Return a variant's JSON type: ``null``, ``string``, ``boolean``, ``array``, ``object`` or ``number``."""
    # Keyed by the first three letters of the Spark type name.
    json_types = {
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
        "ARR": "array",
        "OBJ": "object",
    }
    type_by_prefix = F.create_map(
        *(F.lit(part) for pair in json_types.items() for part in pair)
    )
    return F.coalesce(
        F.try_element_at(type_by_prefix, F.substring(F.schema_of_variant(value), 1, 3)),
        F.lit("number"),
    )


def to_json_string(text: Column) -> Column:
    """Serialize ``text`` as a JSON string literal, or as JSON ``null`` if it is null."""
    json_array = F.to_json(F.array(text))
    return F.substring(json_array, 2, F.length(json_array) - 2)
