"""Small synthetic corpora and shared assertions for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricewright.sources.tables import create_small_table

# Column names the operators use internally, one that differs from an input column only in case,
# and names that need quoting.
CLASHING_NAMES = [
    "salt",
    "slice",
    "draw",
    "rank",
    "group",
    "tie",
    "row",
    "pattern",
    "lines",
    "spans",
    "document",
    "doc",
    "verdict",
    "twin",
    "best",
    "id",
    "rate",
    "n",
    "_c0",
    "a.b",
    "x y",
]


def generate_text(seed: int, n_words: int, consonants: str = "bdgklmnprst") -> str:
    """Generate random pseudo-words. Texts from different seeds share almost no word n-grams."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in consonants for vowel in "aiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def texts_table(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` (starting at 0) and ``text`` columns."""
    return create_small_table(spark, enumerate(texts), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    rows = df.collect()
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)


def assert_no_python_or_cross_joins(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
