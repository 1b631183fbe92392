"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.definitions import read_definition
from factorloom.sources.scratch import create_local_dataframe

SYLLABLES = {
    "aa": "ka lo mi ta ru ne so pi ven dal".split(),
    "bb": "sch ung ber ein keit ge ßo ör ta st".split(),
    "cc": "eau oi é que ment ç lo ai re ion".split(),
}


def words(seed: int, n_words: int, lang: str = "aa") -> list[str]:
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def make_text(seed: int, n_words: int, lang: str = "aa") -> str:
    return " ".join(words(seed, n_words, lang))


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the words at the given positions changed by prefixing an "x"."""
    return " ".join(
        f"x{word}" if i in positions else word for i, word in enumerate(text.split())
    )


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return create_local_dataframe(spark, rows, schema).coalesce(3)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    return df.withColumns({name: F.lit("extra") for name in (*names, "odd.name")})


def get_sample_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.parquet(f"{get_sample_dir()}/{name}.parquet")


def run_reference_sql(name: str, **tables: DataFrame) -> pa.Table:
    """Run the named SQL definition in DuckDB against the given tables."""
    connection = duckdb.connect()
    for table_name, df in tables.items():
        connection.register(table_name, df.toArrow())
    return pa.table(connection.sql(read_definition(name)))
