"""Helpers for building small test corpora. All generated text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Ünï çödé 中文 \U0001f600 a b",
    "\x00\x00",
    "...",
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "row node block key size score spans taken draw epoch text_hash component_id n_words toxic "
    "target is_training"
).split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random alphabetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans(string.digits, "aeioubdklm")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of (doc_id, text, *strings) rows, plus columns to catch name collisions."""
    columns = ["doc_id", "text", *extra_columns]
    schema = pa.schema(
        [(name, pa.int64() if name == "doc_id" else pa.string()) for name in columns]
    )
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    docs_df = spark.createDataFrame(table).repartition(3)
    return docs_df.withColumns({name: lit("clash") for name in _CONFLICTING_COLUMNS})


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    values = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values.values()))


def sorted_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
