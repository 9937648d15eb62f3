"""Tests for column expressions on edge cases where a naive Spark expression would differ."""

import hashlib
import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, isnull, lit

from studylake.functions import codes, dates, json_text, numbers, text
from studylake.functions.fingerprints import content_hash, outline
from studylake.functions.json_text import parse_object, schema_for, value_at
from tests.support import rows, settings


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of `cases` to its value."""

    def assert_expression(expression, cases: dict, data_type: str = "string") -> None:
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        assert dict(df.select("value", expression(col("value"))).collect()) == cases

    return assert_expression


def sha256(canonical_json: str) -> str:
    return hashlib.sha256(canonical_json.encode()).hexdigest()


# Intentionally malformed or non-object JSON inputs.
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "5",
    '"{}"',
    '[{"a": 1}]',
    "<html>",
    '{"a": 1',
    '{"a": 1} and more',
    '{"a": 1}}',
    '{"a": 1}{"a": 2}',
    '{"a": 1}, {"a": 2}',
    '{"a": 1}, "b": {"c": 2}',
    '{"a": 1}], "nextPageToken": "t"}',
    '{"a": 1}],"x":[1',
    '{"a": 1},null],"x":[1',
    '{"a": 1}],"values":[{"a": 2}',
    '{"a": 1, "b": 5}],"x":[1',
    '{"a": 1,}',
    '{"a": 1, "b": {"c": 1,}}',
    '{"a": 1, "b": {"c": tru}}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "raw\nbreak"}',
]


def test_content_hash_uses_canonical_json(check):
    check(
        content_hash,
        {
            '{"b": {"y": null, "x": [2, 1]}, "a": 1}': sha256(
                '{"a":1,"b":{"x":[2,1],"y":null}}'
            ),
            ' {"a":1} ': sha256('{"a":1}'),
            '{"a": 0, "a": 1}': sha256('{"a":1}'),
            '{"a": [1.0, 12.50, 0.00005, 1E16]}': sha256(
                '{"a":[1.0,12.5,5e-05,1e+16]}'
            ),
            '{"a": "é\\u00E9😀\\/\\n\x7f"}': sha256(
                r'{"a":"\u00e9\u00e9\ud83d\ude00/\n\u007f"}'
            ),
            '{"😀": 1, "\uffee": 2}': sha256(r'{"\uffee":2,"\ud83d\ude00":1}'),
            "{}": sha256("{}"),
        },
    )


def test_hash_and_parser_return_null_for_invalid_json_objects(check):
    check(content_hash, dict.fromkeys(INVALID_JSON_OBJECTS))
    check(
        lambda value: parse_object(value, schema_for(["a", "b.c"])),
        dict.fromkeys(INVALID_JSON_OBJECTS),
    )


def test_outline_returns_distinct_path_type_pairs(check):
    expected_pairs = [
        ["a", "array"],
        ["a[]", "null"],
        ["a[]", "number"],
        ["a[]", "object"],
        ["a[].b", "boolean"],
    ]
    check(
        outline,
        {
            '{"a": [1, 2.5, null, {"b": true}]}': json.dumps(expected_pairs),
            "{}": "[]",
            "[]": None,
        },
    )


@pytest.mark.parametrize(
    ("document", "expected"),
    [
        (
            '{"list": [{"x": 1}, "junk", null, [], {"x": true}]}',
            (["1", None, None, None, "true"], None),
        ),
        ('{"list": ["{\\"x\\": 1}"], "after": "kept"}', ([None], "kept")),
        (r'{"list": ["\u007B\"x\": 1}", {"x": 2}]}', ([None, "2"], None)),
        (
            r'{"list": [" {\"x\": 1}", {"x": "1E"}], "after": "2E"}',
            ([None, "1E"], "2E"),
        ),
        ('{"list": [7, {"x": -0.00005}]}', ([None, "-0.00005"], None)),
        ('{"list": {"x": 1}, "after": 4.5}', (None, "4.5")),
        ('{"list": "", "after": "first", "after": "last"}', (None, "last")),
        ('{"list": [5, {"x": "first", "x": "last"}]}', ([None, "last"], None)),
        ('{"list": [], "AFTER": "other case"}', ([], None)),
    ],
)
def test_type_mismatch_does_not_affect_sibling_values(spark, document, expected):
    paths = ["list[].x", "after"]
    parsed_df = spark.range(1).select(
        parse_object(lit(document), schema_for(paths)).alias("parsed")
    )
    assert rows(parsed_df, *(value_at("parsed", path) for path in paths)) == [expected]


def test_parses_duplicate_keys_when_session_disallows_them(spark, check):
    document = '{"list": "misshapen", "a": "first", "a": "last"}'
    mixed_array_document = '{"z": 1, "z": 2, "list": [{"x": "one"}, 5, {"x": "two"}]}'
    schema = schema_for(["list[].x", "a"])
    expected = {
        document: (None, "last"),
        mixed_array_document: ([("one",), None, ("two",)], None),
    }
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        check(lambda value: parse_object(value, schema), expected)


def test_number_parsing_is_independent_of_sibling_values(check):
    scalar_cases = {
        literal: literal for literal in ("45.0", "12345678.5", "5e-05", "-7", "1.5E7")
    }
    scalar_cases |= {
        "12.50": "12.5",
        '"1.0E7"': "1.0E7",
        r'"say \"5\": 1E3"': 'say "5": 1E3',
    }
    array_cases = {"[]": [], '"x"': None, "[3]": [None]}
    cases = {
        f'{{"a": {literal}, "list": {array_json}}}': (expected, elements)
        for literal, expected in scalar_cases.items()
        for array_json, elements in (
            array_cases | {f'[{{"x": {literal}}}]': [(expected,)]}
        ).items()
    }
    check(lambda value: parse_object(value, schema_for(["a", "list[].x"])), cases)


@pytest.mark.parametrize("excess", [0, 1])
def test_hash_and_parser_have_the_same_limits(spark, excess):
    # The JVM can undercount the digits in a long number by up to two.
    digits = json_text.MAX_NUMBER_DIGITS + 3 * excess
    depth = json_text.MAX_DEPTH - 1 + excess
    values = ["-" + "7" * digits, "0." + "7" * (digits - 1), "[" * depth + "]" * depth]
    documents = [f'{{"{name}": {value}}}' for name in "ab" for value in values]
    documents.append(json.dumps({"k" * (json_text.MAX_KEY_CHARACTERS + excess): 1}))
    df = spark.createDataFrame([(document,) for document in documents], "v string")
    json_col = col("v")
    result_df = df.withColumn("hash", content_hash(json_col))
    result_df = result_df.withColumn(
        "parsed", parse_object(json_col, schema_for(["a"]))
    )
    assert rows(result_df, isnull("hash"), isnull("parsed")) == [
        (excess, excess)
    ] * len(documents)


def test_field_names_are_not_interpreted_as_sql(spark):
    names = ["it's", "back\\slash", "`", "${spark}", "value", "text"]
    document = lit(json.dumps({"list": 5} | {name: name for name in names}))
    parsed_df = spark.range(1).select(
        parse_object(document, schema_for([*names, "list[]"]))
    )
    assert rows(parsed_df, *(value_at("col", name) for name in names)) == [tuple(names)]


@pytest.mark.parametrize("path", ["", "a..b", "[0]", "a[x]", "a[0"])
def test_rejects_malformed_json_paths(path):
    with pytest.raises(ValueError, match="Not a JSON path"):
        schema_for([path])


def test_parses_only_complete_valid_dates(check):
    valid = [
        "2021-03-09",
        "2021-3-9",
        "2021/03/09",
        "  2021-03-09 ",
        "2021-03-09T25:x",
        "2021-3-9 10:\n",
    ]
    invalid = [
        "2021-03",
        "2021",
        "",
        None,
        "2021-02-29",
        "21-03-09",
        "2021-03-09x",
        "2021-03-09\n",
        "0000-01-01",
    ]
    check(
        dates.parse_day, dict.fromkeys(valid, date(2021, 3, 9)) | dict.fromkeys(invalid)
    )


def test_month_diff_counts_month_boundaries(check):
    cases = {
        date(2020, 2, 1): 1,
        date(2020, 1, 1): 0,
        date(2018, 12, 31): -13,
        None: None,
    }
    check(lambda end: dates.month_diff(lit(date(2020, 1, 31)), end), cases, "date")


def test_timestamps_are_unaffected_by_dst_in_session_timezone(check):
    dst_gap_time = datetime(2025, 3, 9, 2, 45, 1)
    midnight = lit("2025-03-09").cast("timestamp_ntz")
    check(dates.hour_start, {dst_gap_time: datetime(2025, 3, 9, 2)}, "timestamp_ntz")
    check(
        lambda end: dates.seconds_between(midnight, end),
        {datetime(2025, 3, 10): 86400},
        "timestamp_ntz",
    )


def test_to_count_rounds_half_away_from_zero(check):
    valid = {
        "12": 12,
        " 12.0 ": 12,
        "1E2": 100,
        "12.5": 13,
        "-2.5": -3,
        "2147483647.4": 2**31 - 1,
    }
    invalid = ["", "many", "NaN", "Infinity", "1f", "0x10", "2147483648", "1e400", None]
    check(numbers.to_count, valid | dict.fromkeys(invalid))


def test_round_places_scales_double_before_rounding(check):
    def percentage_of_4000(numerator):
        return numbers.round_places(numbers.percentage(numerator, lit(4000)), 2)

    check(percentage_of_4000, {23: 0.57, 5: 0.13, -5: -0.13, 4000: 100.0}, "bigint")
    check(lambda total: numbers.percentage(lit(1), total), {0: None, 8: 12.5}, "bigint")


def test_missing_phases_normalize_to_unknown(check):
    check(
        codes.normalize_phase,
        {None: "Unknown", "": "Unknown", "NA": "Unknown", "na": "na"},
    )


def test_spelling_key_normalizes_variants_and_preserves_significant_punctuation(check):
    variants = [
        "Ménière's Disease",
        " MENIERES  disease.",
        "Me\u0301nie\u0300re’s-disease",
    ]
    preserved = {
        "HER2+": "her2+",
        "HER2-": "her2-",
        "Grade 1.5": "grade 1.5",
        "": "",
        None: None,
    }
    check(text.spelling_key, dict.fromkeys(variants, "menieres disease") | preserved)
