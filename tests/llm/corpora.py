"""Builders for small test corpora. All texts are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from matchflow.llm.datasets import CORPUS_SCHEMAS
from tests.builders import make_arrow_table, make_df

SYLLABLES = "ba de ki lo mu na pe ri so tu va we".split()
TOXIC_WORDS = ["grumblefop", "snarkwit", "blorthead", "zibbernat"]
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        " \t\n\x0b\x0c\r",
        "one",
        "Two words",
        "twice twice",
        "twice twice",
        "x" * 3000,
    ],
    *[
        "  lead and trail  ",
        "no\xa0break   em　 space\x85 ",
        "ÉTÉ été 😀 日本語 \U0001f9a9",
        "nul\x00 \x1c sep",
    ],
    *[
        "it's  a\n\n \n line's\r\n end\n",
        "a <|endoftext|> b</s><s> <unk>",
        "1234567 3.14 --- ***",
    ],
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice(
            ["", "", "", "", ",", "."]
        )

    return [generate_word() for _ in range(count)]


def spoilt(rng: random.Random, text: list[str]) -> list[str]:
    """Return a random low-quality variant of the words: uppercased, symbol-heavy or repetitive."""
    uppercased, symbol_heavy = [f"{word.upper()}!!" for word in text], [
        f"{word}###" for word in text
    ]
    return rng.choice(
        [
            uppercased,
            symbol_heavy,
            [word for word in text[:6] for _ in range(len(text) // 6)],
        ]
    )


def insulting(rng: random.Random, text: list[str]) -> list[str]:
    return rng.sample(text + rng.sample(TOXIC_WORDS, 2), len(text) + 2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def write_corpus(output_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every corpus table to `output_dir` as Parquet. Omitted tables are written empty."""
    for name, ddl in CORPUS_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
