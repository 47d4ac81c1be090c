"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.llm.corpus import TABLE_SCHEMAS
from tests.building import make_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    *(
        "key",
        "row",
        "count",
        "kept",
        "node",
        "site",
        "line",
        "lines",
        "words",
        "block",
        "shard",
        "part",
        "spans",
    ),
    *(
        "size",
        "digest",
        "payload",
        "stratum",
        "score",
        "token_ids",
        "n_words",
        "_salt",
        "_route",
    ),
)


def random_text(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abdeghiklmnoprstu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def make_documents(
    spark: SparkSession,
    texts: dict | list[tuple],
    lang: str = "en",
    source: str = "web",
) -> DataFrame:
    """Build a documents DataFrame from ids and texts. Tuple rows may also override ``lang`` and ``source``."""
    records = texts.items() if isinstance(texts, dict) else texts
    rows = [
        (*row, *(lang, source)[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in records
    ]
    return make_df(spark, TABLE_SCHEMAS["documents"], rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


LONG_TEXT = random_text(99, 120_000)

EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \n\t\x0b\r ", "en", "web"),
    (4, random_text(4), "en", "web"),
    (4, random_text(4), "en", "web"),
    (4, random_text(5), "en", "web"),
    (None, random_text(6), None, "web"),
    (7, LONG_TEXT, "en", None),
    (8, "Ünï CODE 中文 😀 a\x00b \x1c\x85 it's  12.5%\n\n", "en", "web"),
    (9, "x" * 200_000, "en", "web"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls in every column, empty and very long texts, and duplicate rows and ids.

    Extra columns are added whose names collide with the operators' internal columns.
    """
    return with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
