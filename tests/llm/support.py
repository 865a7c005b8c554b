"""Synthetic test documents with words generated from random syllables."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "doc",
        "digest",
        "count",
        "node",
        "leaf",
        "root",
        "tile",
        "size",
        "words",
        "shingle",
        "position",
    ),
    *(
        "spans",
        "lines",
        "start",
        "rank",
        "pool",
        "length",
        "row",
        "score",
        "kept",
        "vector",
        "origin",
        "n_words",
    ),
    *("n_tokens", "part", "high", "conversation", "_slice"),
)


def generate_text(
    seed: object, n_words: int, consonants: str = "bdklmnprst", vowels: str = "aeiou"
) -> str:
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(
            rng.choice(consonants) + rng.choice(vowels)
            for _ in range(rng.randint(1, 4))
        )
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame of up to three partitions, padding short rows with nulls and adding `CONFLICTING_COLUMNS`."""
    n_columns = schema.count(",") + 1
    df = create_df(
        spark, (row + (None,) * (n_columns - len(row)) for row in rows), schema
    )
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    ).coalesce(3)


EDGE_CASE_ROWS = [
    (9001, None, "en", "web"),
    (9002, "", "en", None),
    (9003, " \t\n\r\n ", None, "web"),
    (9004, "Naïve  café 日本語 😀\x00 it's <|endoftext|> \n\n #1 ", None, None),
    (9005, "one", "en", "web"),
    (9006, generate_text("twice", 60), "en", "web"),
    (9006, generate_text("twice", 60), "en", "web"),
    (9006, generate_text("same id", 70), "en", "web"),
    (None, generate_text("no id", 80), "en", "web"),
    (None, None, None, None),
    (
        9007,
        "\n".join(generate_text(("long", line), 40) for line in range(1500)),
        "en",
        "web",
    ),
    (9008, "x" * 3000, "en", "web"),
]
