"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last preserve the ``documents`` schema.

Every stage treats null text as empty, drops rows with a null ``doc_id``, and never truncates text.
Other columns pass through unchanged, regardless of their names or null values. Empty input
produces empty output.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import (
    exact_dedup,
    near_dedup,
    packing,
    queries,
    substring_dedup,
    toxicity,
)
from skyledger.llm.frames import get_or_create_stage
from skyledger.llm.tokens import vocabulary_file
from skyledger.session import build_session, session_settings, get_shuffle_settings
from skyledger.sources.tables import table_path
from skyledger.workspace import SharedPath, create_scratch_folder


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on ``docs`` and the labels in ``sf_dir``, then drop toxic documents.

    Identical texts get the same prediction. Duplicate rows that pass the filter are preserved.
    """
    labels = queries.training_labels(queries.read_corpus_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, including empty text, keeping the row with the largest ``doc_id``."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster (80% five-word shingle similarity).

    Texts with no words never match and are all kept. Duplicate rows are reduced to one.
    """
    return near_dedup.drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 35-word span that occurs more than once.

    All rows are kept, even if no words remain. Spans in duplicate rows count as repeated.
    """
    return substring_dedup.drop_repeated_passages(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a 2,048-token sequence.

    Empty text yields a chunk containing only the end token. Duplicate rows are packed separately.
    """
    tokenizer = vocabulary_file(queries.PACKING_TOKENIZER)
    return packing.pack_sequences(
        packing.tokenize_and_split(docs, tokenizer, queries.PACKING_END_ID)
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("best_fit_packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet.

    If ``folder`` is given, results persist there and a rerun with the same folder resumes after
    the last completed stage. Use a new folder when the input documents change.
    """
    folder = folder or create_scratch_folder(spark, "corpus")
    df = queries.read_corpus_table(spark, sf_dir)
    for stage_name, stage_func in STAGES:
        df = get_or_create_stage(
            spark, f"{folder}/{stage_name}", partial(stage_func, spark, df, sf_dir)
        )
    return df


def write_sequences(spark: SparkSession, data_dir: str, output: str) -> None:
    """Run the stages in ``<output>/stages`` and write the sequences to ``<output>/sequences``."""
    corpus_bytes = SharedPath(spark, table_path(data_dir, "documents")).size()
    with session_settings(spark, get_shuffle_settings(spark, corpus_bytes)):
        chunks_df = run(spark, data_dir, f"{output}/stages")
        packing.assemble_sequences(chunks_df).write.parquet(f"{output}/sequences")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="give the same one to resume a run"
    )
    options = parser.parse_args(argv)
    write_sequences(build_session(), options.data, options.output)


if __name__ == "__main__":
    main()
