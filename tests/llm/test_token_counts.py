"""Test token counts against the reference tokenizer applied to whole texts."""

import json
import os
import random
from functools import partial
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from studylake.llm import queries
from studylake.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    sorted_rows,
    random_text,
    read_rows,
)

# Fragments whose boundaries naive text splitting would handle incorrectly.
TEXT_FRAGMENTS = [
    *"asSKe17'!.<>|=_ \t\n\r\x0b\x1c\x00\x85\xa0éİΣß中²\U0001f600",
    *"\N{EM SPACE}\N{KELVIN SIGN}\N{COMBINING ACUTE ACCENT}\N{COMBINING LONG SOLIDUS OVERLAY}",
    *["'s", "'re", "'LL", "  ", "word", "2024"],
    *["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"],
    *["\N{LOWER ONE EIGHTH BLOCK}", "Á", "<s>", "<unk>", "<0x41>", " " * 17],
]


def tokenizer_file(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def expected_counts(rows, path):
    if path.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        encode = partial(Tokenizer.from_file(path).encode, add_special_tokens=False)
    texts = ((doc_id, text or "") for doc_id, text in rows)
    return sorted_rows(
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts
    )


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
@pytest.mark.parametrize("slots", [7, 2**16])
def test_counts_match_tokenizer_regardless_of_table_and_cache_size(spark, name, slots):
    rng = random.Random(slots)
    path = tokenizer_file(name)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(6000)
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (None, "no id"), (0, texts[0])]
    counts_df = count_tokens(
        make_docs_df(spark, rows), path, 200, table_slots=slots, cache_slots=slots
    )
    assert sorted_rows(counts_df.collect()) == expected_counts(rows, path)


@pytest.mark.parametrize(
    "texts", [[], [None], [random_text(1, 250_000), "ab" * 50_000]]
)
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_handles_empty_tables_and_very_long_texts(spark, texts, name):
    rows = list(enumerate(texts))
    path = tokenizer_file(name)
    assert sorted_rows(
        count_tokens(make_docs_df(spark, rows), path).collect()
    ) == expected_counts(rows, path)


def test_rejects_unsupported_pre_tokenizer(spark, tmp_path):
    tokenizer_config = json.loads(Path(tokenizer_file("word_bpe_49k.json")).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(tokenizer_config | {"pre_tokenizer": None})
    )
    with pytest.raises(ValueError, match="pre-tokens"):
        count_tokens(make_docs_df(spark, []), str(tmp_path / "other.json"))


def test_token_counts_query_matches_tokenizer_without_shuffle(spark, sample_data):
    rows = read_rows(sample_data, "documents", "doc_id", "text")
    expected = expected_counts(rows, tokenizer_file("word_bpe_49k.json"))
    counts_df = queries.token_counts(spark, sample_data)
    assert sorted_rows(counts_df.collect()) == sorted_rows(
        (*row, row[2] > 2048) for row in expected
    )
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
