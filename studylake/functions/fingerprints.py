"""Content hashes and schema fingerprints for JSON documents.

Both require a recursive traversal that no Spark built-in provides, so they run as Arrow UDFs.
The helpers are nested functions, which Spark serializes by value, so executors do not need this
package installed.
"""

import hashlib
import json
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, explode

from studylake.functions.json_text import (
    MAX_DEPTH,
    MAX_KEY_CHARACTERS,
    MAX_NUMBER_DIGITS,
)

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def content_hash(text: Column) -> Column:
    """Return the SHA-256 hex digest of a canonicalized JSON object, or null for any other input.

    The canonical form is compact, sorts keys recursively, escapes everything outside printable
    ASCII and writes each number in its shortest form, treating `1` and `1.0` as distinct.
    Spark's JSON writers differ on the last two points, so they would not match stored hashes.

    The result is a single-row generator, which prevents a filter on the hash from recomputing it.
    Use it directly in `select` or `withColumn`.
    """
    canonical_encoder = json.JSONEncoder(
        sort_keys=True, separators=(",", ":"), check_circular=False
    )

    def hash_document(document: dict) -> str:
        return hashlib.sha256(
            canonical_encoder.encode(document).encode("ascii")
        ).hexdigest()

    return explode(array(_apply_fingerprint_udf(hash_document, text)))


def outline(text: Column) -> Column:
    """Return the distinct (path, type) pairs as a sorted JSON array, or null if not a JSON object.

    Spark's schema inference would merge array element types and hide type conflicts.
    """

    def collect_path_types(
        prefix: str, children: Iterable[tuple[str, object]], path_types: set
    ) -> set:
        for step, node in children:
            path, node_type = prefix + step, type(node)
            path_types.add((path, _JSON_TYPES[node_type]))
            if node_type is dict:
                collect_path_types(path + ".", node.items(), path_types)
            elif node_type is list:
                collect_path_types(
                    path, [("[]", element) for element in node], path_types
                )
        return path_types

    def serialize_path_types(document: dict) -> str:
        return json.dumps(
            sorted(collect_path_types("", document.items(), set())),
            check_circular=False,
        )

    return _apply_fingerprint_udf(serialize_path_types, text)


def _apply_fingerprint_udf(
    fingerprint_fn: Callable[[dict], str], text: Column
) -> Column:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def validate_number_length(number: str) -> str:
        if (
            len(number) > MAX_NUMBER_DIGITS
            and sum(map(str.isdigit, number)) > MAX_NUMBER_DIGITS
        ):
            raise ValueError("The number is too long")
        return number

    def is_within_limits(json_str: str, document: dict) -> bool:
        if len(json_str) <= 2 * MAX_DEPTH or (
            len(json_str) <= MAX_KEY_CHARACTERS
            and json_str.count("[") + json_str.count("{") <= MAX_DEPTH
        ):
            return True
        level: list = [document]
        for _ in range(MAX_DEPTH):
            objects = [node for node in level if isinstance(node, dict)]
            if any(len(key) > MAX_KEY_CHARACTERS for node in objects for key in node):
                return False
            children = (
                node.values() if isinstance(node, dict) else node for node in level
            )
            level = [
                node
                for nodes in children
                for node in nodes
                if isinstance(node, dict | list)
            ]
            if not level:
                return True
        return False

    def fingerprint(json_strings: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_constant=reject_constant,
            parse_int=lambda number: int(validate_number_length(number)),
            parse_float=lambda number: float(validate_number_length(number)),
        )

        def try_fingerprint(json_str: str) -> str | None:
            try:
                document = decoder.decode(json_str)
                is_valid = isinstance(document, dict) and is_within_limits(
                    json_str, document
                )
                return fingerprint_fn(document) if is_valid else None
            except (ValueError, RecursionError):
                return None

        # Replays are common, so parse each distinct string only once per batch.
        encoded = json_strings.dictionary_encode()
        fingerprints = [
            try_fingerprint(json_str) for json_str in encoded.dictionary.to_pylist()
        ]
        return pa.array(fingerprints, pa.string()).take(encoded.indices)

    return arrow_udf(fingerprint, "string")(text)
