"""Helpers for building small test corpora. All texts and languages are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka lo mi nu ta ri so ve".split(),
    "bb": "sch ung ver ei pf keit zu ö".split(),
    "cc": "eau oi que é tion aux ç ille".split(),
    "dd": "жи шо ны цу дра вё ку".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "\x00",
    "😀 naïve\xa0a \x1c 中文",
    "a\n\na\n \n \na",
    "w" * 3000,
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: Random, n_words: int, language: str = "aa") -> str:
    """Generate random text in which about a third of the words come from the language's few common words."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 3, 4]))) for _ in range(n_words)
    )


def make_near_duplicate(rng: Random, text: str, n_edits: int) -> str:
    """Create a near-duplicate by randomly replacing, inserting or deleting words."""
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame, padding missing trailing columns with nulls."""
    return make_df(
        spark, DOCUMENTS_SCHEMA, [(*row, *[None] * (5 - len(row))) for row in rows]
    )


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' own, plus one with a dot in its name."""
    return df.withColumns(
        {name: lit("extra") for name in ("row", "block", "a.b", *names)}
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
