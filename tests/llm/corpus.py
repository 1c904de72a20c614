"""Helpers for building small test corpora. All texts, including malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wä zé".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "a",
    "it's I'LL we've 'tis ''s",
    "two  spaces,   three\n\n and a tail \n ",
    "no break   wide　space  x \x85 \x1c y",
    "naïve Ärger İstanbul ǅ é Привет мир 日本語の文章 👩‍👩‍👧 ٣٤",
    "nul\x00byte <|endoftext|> 3.14159 1,000,000 ...",
]


def table(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(3)


def words(chance: random.Random, count: int) -> list[str]:
    return [
        "".join(chance.choices(SYLLABLES, k=chance.randint(1, 4))) for _ in range(count)
    ]


def generate_sentences(chance: random.Random, count: int) -> str:
    sentences = (" ".join(words(chance, chance.randint(5, 14))) for _ in range(count))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def prose(chance: random.Random, lines: int = 4) -> str:
    return "\n".join(
        generate_sentences(chance, chance.randint(3, 5)) for _ in range(lines)
    )


def junk(chance: random.Random, lines: int = 4) -> str:
    """Generate low-quality text by applying one of three corruptions to synthetic prose."""
    corrupt_line = chance.choice(
        [
            lambda line: line.upper().replace(" ", "!! "),
            lambda line: line.replace(" ", "### "),
            lambda line: " ".join(line.split()[:1] * 30),
        ]
    )
    return "\n".join(map(corrupt_line, prose(chance, lines).split("\n")))


def apply_random_edits(chance: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for index in chance.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{chance.getrandbits(32)}"
    return " ".join(tokens)
