"""Small synthetic corpora and helpers for tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "two words",
    "It's 12345 o'clock,  isn't it?\n\n\nWE'LL see...  \n",
    "İ. İstanbul, ΟΔΟΣ. Straße! été, ǅ; ŉ? ʹ. ≮ aͅ .",
    "no break   em　 \u0085 next \x1c\x1f sep\x00nul\x0b\x0c\r\nend ",
    "漢字のテキスト。한국어 текст, العربية. 👩‍👩‍👧 ½ ²",
    "<|endoftext|> and <|startoftext|>#",
    "a" * 3000 + " " + "-" * 1500 + " " * 1200 + "ab" * 400,
    "la " * 2000,
]


def prose(generator: random.Random, words: int) -> str:
    """Generate random text from a vocabulary large enough to avoid accidental repeated passages."""
    syllables = ["ka", "lo", "mi", "ne", "su", "tä", "vo", "ré", "zu", "pi", "do", "fa"]
    return " ".join(
        "".join(generator.choices(syllables, k=generator.randint(2, 4)))
        for _ in range(words)
    )


def replace_random_words(generator: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for position in generator.sample(range(len(words)), num_edits):
        words[position] = prose(generator, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, num_partitions: int = 3):
    """Build a DataFrame from (doc_id, text) rows.

    Adds extra columns to expose name collisions and, unless `rows` is empty, a row with a null ID.
    """
    rows = [*rows, (None, "a row without an id")] if rows else []
    colliding_names = [
        "id",
        "size",
        "count",
        "kept",
        "shard",
        "block",
        "digest",
        "score",
        "odd.name",
    ]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    } | {name: pa.array([None] * len(rows), pa.string()) for name in colliding_names}
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
