"""Test PII seed detection against reference regexes, and bootstrapping on synthetic contexts.

Every address, number and handle in this file is fictitious.
"""

import hashlib
import random
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from studylake.llm import identifiers, queries
from studylake.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    sorted_rows,
    random_text,
    read_rows,
)


def digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card_number(card_digits):
    weighted = "".join(
        str(digit * (1 + pos % 2)) for pos, digit in enumerate(reversed(card_digits))
    )
    return 13 <= len(card_digits) <= 19 and sum(digits(weighted)) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: is_card_number(digits(m))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}
TEXT_FRAGMENTS = [
    *"a@.+- (_é01\U0001f600",
    "256",
    "b.c",
    "@d.e",
    "1.2.3",
    "555 0100",
    "4111111111111111",
]


def expected_seeds(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def learned(spark, texts, **options):
    results = find_personal_data(
        make_docs_df(spark, enumerate(texts)), **options
    ).collect()
    return {
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in results
        for span in row.spans
        if span.learned
    }


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_seed_mentions_match_reference_regexes(text):
    assert identifiers.find_seed_mentions(text) == expected_seeds(text)


def test_scans_adversarial_texts_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "a@", "+1 ", "1-", "@a", "a.", "(1"):
        list(
            identifiers.find_candidate_mentions(
                fragment * 100_000, identifiers.find_seed_mentions(fragment * 100_000)
            )
        )
    assert time.process_time() - start_time < 10


def test_learned_identifiers_bootstrap_new_patterns(spark):
    local_numbers = [f"555 01{i:02}" for i in range(40)]
    texts = [
        f"{random_text(i, 3)} ring me on +1 {i} 555 0100 {random_text(-i, 3)}"
        for i in range(200, 400)
    ]
    texts += [
        f"{random_text(i, 3)} Ring me on {number}."
        for i, number in enumerate(local_numbers)
    ]
    texts += [
        f"{random_text(i, 3)} pager {number}" for i, number in enumerate(local_numbers)
    ]
    texts += ["new pager 555-0999", "invoice 555-0998 is due"]
    expected_first_pass = {("phone", number) for number in local_numbers}
    assert learned(spark, texts, passes=1) == expected_first_pass
    assert learned(spark, texts) == expected_first_pass | {("phone", "555-0999")}


def test_learns_context_pattern_when_most_of_its_identifiers_are_unseen(spark):
    local_numbers = [f"555 {i:04}" for i in range(1000)]
    texts = [f"{random_text(i, 3)} ring me on +1 {i} 555 0100" for i in range(200, 250)]
    texts += [
        f"{random_text(i, 3)} ring me on {number}"
        for i, number in enumerate(local_numbers)
    ]
    texts += [f"{random_text(i, 3)} user{i}@example.com" for i in range(2000, 2200)]
    assert learned(spark, texts, passes=1) == {
        ("phone", number) for number in local_numbers
    }


def test_ignores_common_words_when_all_seeds_have_same_kind(spark):
    templates = ["user{}@example.com", "order-{}00", "item-{}00"]
    texts = [
        f"{('the', 'and')[i % 2]} {templates[i % 3].format(i)}" for i in range(600)
    ]
    assert learned(spark, texts) == set()


def test_ignores_generic_and_single_seed_contexts(spark):
    rng = random.Random(0)
    templates = ["user{}@example.com", "192.0.2.{}", "order-{}00"]
    texts = [f"see the {rng.choice(templates).format(i)} now" for i in range(200)]
    texts += ["write to one@example.com"] * 50 + ["write to room_101"]
    assert learned(spark, texts) == set()


def test_redaction_preserves_rows_columns_and_surrounding_text(spark):
    long_text = random_text(1, 200_000)
    cases = [
        (1, "\U0001f600 a@example.com, 192.0.2.1!", "\U0001f600 [EMAIL], [IP]!"),
        (2, "192.0.2.1@example.com twice", "[EMAIL] twice"),
        (2, "192.0.2.1@example.com twice", "[EMAIL] twice"),
        (2, "same id, 4111 1111 1111 1112", "same id, 4111 1111 1111 1112"),
        (None, "card 4111 1111 1111 1111", "card [CARD]"),
        (3, long_text + " +1 (202) 555-0100", long_text + " [PHONE]"),
        *((None, text, text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = make_docs_df(spark, [case[:2] for case in cases])
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert sorted_rows(row[:2] for row in redacted_df.collect()) == sorted_rows(
        case[::2] for case in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert redact_personal_data(make_docs_df(spark, [])).collect() == []


def test_personal_data_spans_query_on_sample_data(spark, sample_data):
    texts = dict(read_rows(sample_data, "documents", "doc_id", "text"))
    results = queries.personal_data_spans(spark, sample_data).collect()
    assert len(results) == len(texts)
    for row in results:
        seeds = expected_seeds(texts[row.doc_id])
        serialized_seeds = [":".join(map(str, seed)) for seed in seeds]
        assert list(row[1:5]) == [
            sum(seed[0] == kind for seed in seeds) for kind in RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_seeds).encode()).hexdigest()
        )
        assert set(serialized_seeds) <= set(row.spans.split(","))


def test_learns_new_identifier_kind_from_few_examples(spark):
    # The record numbers and the email address are fictitious.
    texts = [
        f"{random_text(i, 5)} record no. MR{7000 + i}x {random_text(i + 99, 5)}"
        for i in range(24)
    ]
    texts += [f"{random_text(i, 5)} order ZZ{7000 + i}x" for i in range(24)]
    docs_df = make_docs_df(
        spark, enumerate([*texts, "record no. 55-ab-99 of a@example.com"])
    )
    example_rows = [("chart", f"mr{7000 + i}X") for i in range(20)] + [
        (None, "zz7000x"),
        ("chart", None),
    ]
    examples_df = spark.createDataFrame(example_rows, "kind string, identifier string")
    results = (
        find_personal_data(docs_df, examples=examples_df).orderBy("doc_id").collect()
    )
    kinds = [[span.kind for span in row.spans] for row in results]
    assert kinds == [["chart"]] * 24 + [[]] * 24 + [["email", "chart"]]
    redacted_row = (
        redact_personal_data(docs_df, examples=examples_df)
        .filter("doc_id = 48")
        .first()
    )
    assert redacted_row.text == "record no. [CHART] of [EMAIL]"
