"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ringrank.sources.literals import create_literal_df
from ringrank.storage.scratch import materialize

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for internal columns and lambda variables.
CONFLICTING_COLUMNS = (
    "row count key content offset shard slot size digest keep_id kept component_id set_id x i "
    "words lines passages remainder start end ids queue score toxic license own rule host _join_key"
).split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_words(count: int, seed: object) -> list[str]:
    """Generate words of one to three syllables. Different seeds share no long n-grams."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(count: int, seed: object) -> str:
    """Return the output of ``generate_words`` joined with spaces."""
    return " ".join(generate_words(count, seed))


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Return ``text`` with words randomly replaced, inserted or deleted."""
    rng = random.Random(str(seed))
    words = text.split()
    for new_word in generate_words(num_edits, ("edit", seed)):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"{new_word}x"], [f"{new_word}x", words[pos]], []]
        )
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE ",
    "Élan vital",
    "élan\u00a0vital \x85 \u2028 \x1c end",
    "\U0001f600 \U0001f600 漢字 e\u0301 \x00 nul",
    "a b c d e",
    "A\tb\nc  d e\n",
    "same line\nsame line\n\n \nsame line \nsame line",
    "again " * 300,
    "x" * 20_000,
    generate_text(60_000, "very long"),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a materialized DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return materialize(
        create_literal_df(spark, rows_with_defaults, SCHEMA).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Prepend columns to ``df`` that expose name collisions and quoting bugs."""
    return df.select(
        *(lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]), "*"
    )


def run_reference_sql(statement: str, docs_df: DataFrame) -> pa.Table:
    """Run a SQL statement in DuckDB, with ``docs_df`` registered as the ``documents`` view."""
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of a small DataFrame as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
