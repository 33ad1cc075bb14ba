"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.frames import create_literal_df

SYLLABLES = (
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ké",
    "la",
    "mi",
    "no",
    "pü",
    "ra",
    "si",
    "to",
    "vu",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "\t\x0b\x0c\r",
    "x",
    "?!",
    "a\x00b \x1c\x85\xa0\u2028 c",
    "İSTANBUL Straße ÉÉ e\u0301",
    "数据 👩‍👩‍👧 данные",
    "it's  I'LL we've 3.14 \r\n",
)


def generate_text(rng: Random, n_words: int) -> str:
    """Generate space-separated words from random syllables."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


def create_documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) pairs."""
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(3)


def create_numbered_documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents(spark, enumerate(texts))


def collect_ordered_by_id(df: DataFrame, *columns: str) -> list:
    """Collect rows ordered by doc_id, as values for one column or tuples for several."""
    rows = df.orderBy("doc_id", *columns).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def add_dummy_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns, typed as maps so that no operator can use them by accident."""
    return df.withColumns(dict.fromkeys(names, F.create_map(F.lit("extra"), F.lit(1))))
