"""Parse JSON with strict syntax validation while tolerating schema mismatches.

Paths select values in a document: `a.b` is a field, `a.b[0]` is one array element, and
`a.b[].c` is an array of field `c` from every element.

Expressions are built as SQL strings. They have hundreds of nodes, and making a JVM call for each
node would take longer than running many of the queries.
"""

import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, explode, expr
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

PathStep = str | int | None

# Parser limits. Input that exceeds any of them is treated as invalid JSON and gets no hash.
MAX_DEPTH = 998
MAX_NUMBER_DIGITS = 1000
MAX_KEY_CHARACTERS = 50_000

_PATH = re.compile(r"[^.\[\]]+(\[\d*\])*(\.[^.\[\]]+(\[\d*\])*)*")
_PATH_STEP = re.compile(r"([^.\[\]]+)|\[(\d*)\]")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
# Randomized so that a document cannot spoof the sentinel that ends its envelope.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex[:16]}"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_KEY_STRING_OR_NUMBER = (
    rf'"({_STRING_CONTENT})"(?=\s*+:)|"{_STRING_CONTENT}"|(-?[0-9][0-9.eE+-]*+)'
)
_EXPONENT = r"E(?<=[0-9]E)-?[0-9]"
# Prefixes of strings that could be mistaken for an object or array once unquoted.
_JSON_LIKE_STRING_PREFIXES = ('"{', '"[', r'"\u007', r'"\u005')


class PathConflict(ValueError):
    """Raised when two paths require incompatible structures and cannot share a schema."""


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse `text` into a struct with string leaves, or null if it is not a valid JSON object.

    A value that does not match `schema` becomes null without affecting its siblings.
    Numbers use their shortest form, but very large or very small ones keep their original format.
    A single `from_json` handles nearly all rows. It drops a whole array if one element mismatches,
    and turns 12345678.5 into 1.23456785E7, so the few rows showing either symptom are reparsed.

    The result is a single-row generator; use it directly in `select` or `withColumn`. It blocks
    Catalyst's predicate pushdown, which would otherwise repeat the parse once per predicate.
    """
    # The parser ignores trailing content, so append a sentinel value that it must also reach.
    wrapped_json = (
        f"""concat('{{"{_SENTINEL_KEY}":[', text, ',{{"{_SENTINEL_KEY}":true}}]}}')"""
    )
    document = f"envelope.{_SENTINEL_KEY}[0]"
    parse_lambda = f"""
        text -> transform(array({_parse_envelope(wrapped_json, schema)}), envelope -> CASE
            WHEN {_is_valid_envelope("envelope")} AND ({_may_have_exponent(document, schema)}) IS NOT TRUE
                THEN {_struct({name: _field(document, name) for name in schema.names})}
            WHEN exists(array({_parse_envelope(wrapped_json, StructType())}), bare -> {_is_valid_envelope("bare")})
                THEN {_reparse_document("text", schema)}
        END)[0]
    """
    return explode(call_function("transform", array(text), expr(parse_lambda)))


def schema_for(paths: Iterable[str]) -> StructType:
    """Build the minimal schema that reads every path as a string."""
    return _type_for([_steps(path) for path in paths])


def value_at(document_col: str, path: str) -> Column:
    """Extract the value at `path` from a column parsed with `schema_for`, or null if missing."""
    return expr(_extract_path(document_col, _steps(path)))


def _parse_envelope(wrapped_json: str, schema: StructType) -> str:
    array_type = ArrayType(StructType(list(schema)).add(_SENTINEL_KEY, BooleanType()))
    envelope_schema = (
        StructType().add(_SENTINEL_KEY, array_type).add("rejected", StringType())
    )
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in _STRICT_JSON_OPTIONS.items()
    )
    return (
        f"from_json({wrapped_json}, {_literal(envelope_schema.json())}, map({options}))"
    )


def _is_valid_envelope(envelope: str) -> str:
    value, sentinel = (f"get({envelope}.{_SENTINEL_KEY}, {index})" for index in (0, 1))
    return f"{envelope}.rejected IS NULL AND {value} IS NOT NULL AND {sentinel}.{_SENTINEL_KEY} IS TRUE"


def _may_have_exponent(value: str, data_type: DataType) -> str:
    """Flag leaves that may use scientific notation. A first-byte check rules out most strings."""
    if isinstance(data_type, StructType):
        conditions = [
            _may_have_exponent(_field(value, field.name), field.dataType)
            for field in data_type
        ]
        return " OR ".join(conditions) or "false"
    if isinstance(data_type, ArrayType):
        return f"exists({value}, element -> {_may_have_exponent('element', data_type.elementType)})"
    return f"{value} < ':' AND contains({value}, 'E')"


def _reparse_document(text: str, schema: StructType) -> str:
    """Apply `_reparse` to a whole document, computing the expensive skeleton only when needed."""
    skeleton = f"""regexp_replace({text}, r'{_KEY_STRING_OR_NUMBER}', '"$1$2"')"""
    ambiguity_checks = [
        f"contains({text}, {_literal(prefix)})" for prefix in _JSON_LIKE_STRING_PREFIXES
    ]
    ambiguity_checks.append(f"string(value) RLIKE r'{_EXPONENT}'")
    return _reparse(text, skeleton, " OR ".join(ambiguity_checks), schema)


def _reparse(text: str, skeleton: str, needs_skeleton: str, data_type: DataType) -> str:
    """Build SQL that parses an object or array as `value`, handling array elements individually.

    `skeleton` is the same JSON with string values emptied and numbers quoted. It distinguishes
    objects from strings that look like objects, and preserves number formatting. Unless the
    `needs_skeleton` condition holds, the parsed value is reused as the skeleton.
    """
    shallow_schema = _literal(_with_text_elements(data_type).json())
    parsed_skeleton = (
        f"if({needs_skeleton}, from_json({skeleton}, {shallow_schema}), value)"
    )
    # Bind both as lambda arguments so that they are parsed once rather than once per field.
    merged = f"transform(array({parsed_skeleton}), bare -> {_merge_with_skeleton('value', 'bare', data_type)})[0]"
    return (
        f"transform(array(from_json({text}, {shallow_schema})), value -> {merged})[0]"
    )


def _with_text_elements(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_text_elements(f.dataType)) for f in data_type]
        )
    return ArrayType(StringType()) if isinstance(data_type, ArrayType) else data_type


def _merge_with_skeleton(value: str, skeleton: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields = {
            field.name: _merge_with_skeleton(
                _field(value, field.name), _field(skeleton, field.name), field.dataType
            )
            for field in data_type
        }
        return f"if({value} IS NULL, NULL, {_struct(fields)})"
    if isinstance(data_type, StringType):
        return f"if(contains({value}, 'E') AND {skeleton} RLIKE '^-?[0-9]', {skeleton}, {value})"
    if isinstance(element_type := data_type.elementType, StringType):
        element_expr = _merge_with_skeleton("part", "outline", element_type)
    else:
        opening_bracket = "{" if isinstance(element_type, StructType) else "["
        parsed = _reparse("part", "outline", "part != outline", element_type)
        element_expr = f"if(startswith(outline, '{opening_bracket}'), {parsed}, NULL)"
    return f"zip_with({value}, {skeleton}, (part, outline) -> {element_expr})"


def _struct(fields: dict[str, str]) -> str:
    pairs = ", ".join(f"{_literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def _field(value: str, name: str) -> str:
    return f"{value}[{_literal(name)}]"


def _literal(text: str) -> str:
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", text) + "'"


def _steps(path: str) -> list[PathStep]:
    """Split a path into field names (str), array indices (int) and array wildcards (None)."""
    if not _PATH.fullmatch(path):
        raise ValueError(f"Not a JSON path: {path!r}")
    return [
        name or (int(index) if index else None)
        for name, index in _PATH_STEP.findall(path)
    ]


def _type_for(paths: Sequence[Sequence[PathStep]]) -> DataType:
    if not any(paths):
        return StringType()
    if not all(paths):
        raise PathConflict("One path ends where another goes on")
    starts_with_field = [isinstance(steps[0], str) for steps in paths]
    if not any(starts_with_field):
        return ArrayType(_type_for([steps[1:] for steps in paths]))
    if not all(starts_with_field):
        raise PathConflict("One path expects an object where another expects an array")
    names = dict.fromkeys(steps[0] for steps in paths)
    if len({name.lower() for name in names}) < len(names):
        raise PathConflict(
            "Spark cannot tell apart field names that differ only in case"
        )
    schema = StructType()
    for name in names:
        schema.add(name, _type_for([steps[1:] for steps in paths if steps[0] == name]))
    return schema


def _extract_path(value: str, steps: Sequence[PathStep]) -> str:
    if not steps:
        return value
    step, rest = steps[0], steps[1:]
    if isinstance(step, str):
        return _extract_path(_field(value, step), rest)
    if step is not None:
        return _extract_path(f"get({value}, {step})", rest)
    if all(isinstance(remaining_step, str) for remaining_step in rest):
        # Field access already maps over an array of structs, and supports codegen.
        return _extract_path(value, rest)
    return f"transform({value}, element -> {_extract_path('element', rest)})"
