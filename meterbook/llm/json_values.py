"""Strict parsing, canonical serialisation and schema validation of JSON values."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping

Schema = Mapping | bool

MAX_DEPTH = 256

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps each JSON Schema constraint keyword to the type it applies to and a predicate that checks it.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "const",
    "anyOf",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse_json(text: str) -> object:
    """Parse a JSON string, converting whole numbers to integers regardless of notation.

    Raises:
        ValueError: If the text is malformed, has duplicate keys, is nested too deeply, or contains a
            non-finite number or a character that cannot be encoded as UTF-8.
    """
    try:
        value = json.loads(
            text,
            object_pairs_hook=_build_object,
            parse_float=_number,
            parse_constant=_number,
        )
        if (
            text.count("[") + text.count("{") > MAX_DEPTH
            and _nesting_depth(value) > MAX_DEPTH
        ):
            raise RecursionError
    except RecursionError as error:
        raise ValueError("the value is nested too deeply") from error
    canonical(value).encode()
    return value


def _nesting_depth(value: object) -> int:
    if not isinstance(value, (list, dict)):
        return 0
    return 1 + max(
        map(_nesting_depth, value.values() if isinstance(value, dict) else value),
        default=0,
    )


def _build_object(members: list[tuple[str, object]]) -> dict:
    if len(value := dict(members)) < len(members):
        raise ValueError("a key is repeated")
    return value


def _number(text: str) -> int | float:
    if not math.isfinite(value := float(text)):
        raise ValueError(f"{text} is not a finite number")
    return int(value) if value.is_integer() else value


def canonical(value: object) -> str:
    """Serialise a parsed value to canonical JSON: keys sorted by code point, no whitespace, minimal escaping."""
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))


def unsupported_keywords(schema: Schema) -> set[str]:
    """Return the keywords anywhere in a JSON Schema that :func:`iter_schema_violations` would silently ignore."""
    if isinstance(schema, bool):
        return set()
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    subschemas += [*schema.get("properties", {}).values(), *schema.get("anyOf", [])]
    return (
        schema.keys()
        - _LIMIT_KEYWORDS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ).union(*map(unsupported_keywords, subschemas))


def iter_schema_violations(
    value: object, schema: Schema, path: str = "$"
) -> Iterator[str]:
    """Validate a parsed value against a JSON Schema, yielding the path and failed keyword of each violation."""
    if isinstance(schema, bool):
        if not schema:
            yield f"{path}: not allowed"
        return
    yield from (
        f"{path}: {keyword}"
        for keyword in sorted(schema)
        if not _satisfies_keyword(value, keyword, schema[keyword])
    )
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        yield from (
            f"{path}.{name}: required"
            for name in schema.get("required", [])
            if name not in value
        )
        for name in sorted(value):
            property_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_schema_violations(
                value[name], property_schema, f"{path}.{name}"
            )


def _satisfies_keyword(value: object, keyword: str, constraint: object) -> bool:
    if keyword in _LIMIT_KEYWORDS:
        json_type, predicate = _LIMIT_KEYWORDS[keyword]
        return type(value) not in _TYPES[json_type] or bool(
            predicate(value, constraint)
        )
    match keyword:
        case "type":
            return any(
                type(value) in _TYPES[json_type]
                for json_type in (
                    [constraint] if isinstance(constraint, str) else constraint
                )
            )
        case "const" | "enum":
            allowed = parse_json(
                json.dumps([constraint] if keyword == "const" else constraint)
            )
            return canonical(value) in map(canonical, allowed)
        case "anyOf":
            return any(
                not any(iter_schema_violations(value, subschema))
                for subschema in constraint
            )
    return True
