"""Builders for small test corpora. All text here and in the tests that use them is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linktime.sources.tables import create_local_dataframe

# Syllables for synthetic languages. The last one uses Cyrillic script.
SYLLABLES = {
    "aa": "th ing er an on re ed nd sh wh ly".split(),
    "bb": "sch ung keit ü ä ein ich ber zu pf".split(),
    "cc": "ка то ми ра ны ло ст пр вё жи".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row_key wanted kept rows chosen content weight member node label block size serial position "
    "target spans pattern rest score number address payload site layout digest part"
).split()


def words(seed: int, count: int, language: str = "aa") -> list[str]:
    """Generate random words of two to four syllables, with few duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def make_text(seed: int, count: int = 60, language: str = "aa") -> str:
    """Join the output of ``words`` into a space-separated string."""
    return " ".join(words(seed, count, language))


def replace_words(text: str, indices: Iterable[int], prefix: str = "x") -> str:
    """Replace the words at ``indices`` with placeholder tokens."""
    indices = set(indices)
    return " ".join(
        f"{prefix}{i}" if i in indices else word for i, word in enumerate(text.split())
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of ID, text, and optional language and source."""
    padded_rows = ((*row, *("aa", "web")[len(row) - 2 :]) for row in rows)
    return create_local_dataframe(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.withColumns(
        {name: lit("mine") for name in [*CLASHING_COLUMNS, "odd.name"]}
    )
