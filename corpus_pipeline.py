"""Turn raw documents into packed training sequences in five stages.

    spark-submit corpus_pipeline.py TABLES OUTPUT

TABLES contains `documents.parquet` and `labels.parquet`. Each stage consumes the full output of
the previous one, and all but the last preserve the input columns, whatever their names. Texts
are never truncated, and an empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from lumatile.llm import queries
from lumatile.llm.batches import unique_column_name
from lumatile.llm.jaccard import drop_near_duplicates
from lumatile.llm.secret_scan import redact_secrets
from lumatile.llm.substrings import remove_repeats
from lumatile.llm.tables import read_corpus_table
from lumatile.session import get_session, new_work_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.3 on a classifier trained on the labels in `sf_dir`.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. If there
    are no labels, all documents are kept.
    """
    model = queries.quality_model(spark, sf_dir)
    return _apply_preserving_columns(
        docs,
        ["score"],
        lambda df: model.score(df).where(col("score") >= queries.MIN_QUALITY),
    )


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact or near duplicates.

    Rows with null or empty text, or a null id, are all kept. Rows sharing an id are reduced to one.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 35-word span, and drop documents that lose all their words.

    Null and empty texts are unchanged, and a duplicate row counts as a second occurrence.
    """

    def remove_repeated_spans(df: DataFrame) -> DataFrame:
        return remove_repeats(df).where("n_removed = 0 OR n_removed < n_words")

    return _apply_and_update_n_chars(
        docs,
        lambda df: _apply_preserving_columns(
            df, ["n_words", "n_removed"], remove_repeated_spans
        ),
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. All rows are kept, including duplicates.

    Texts without secrets, including null and empty ones, are unchanged.
    """
    return _apply_and_update_n_chars(docs, redact_secrets)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 4096-token sequences, returning one row of token ids per chunk.

    Null or empty text yields only the end-of-text token, and duplicate rows are each packed.
    """
    return queries.training_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_similar),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages and return the output of the last one.

    Each stage writes a new Parquet table named after it, under `output` or the shared work folder.
    """
    output = output or new_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs


def _apply_preserving_columns(
    docs: DataFrame, added_columns: list[str], transform
) -> DataFrame:
    """Apply a transform and drop the columns it adds, preserving input columns of the same name."""
    conflicts = (name for name in docs.columns if name.lower() in added_columns)
    temp_names = {name: unique_column_name(docs, name.lower()) for name in conflicts}
    result = transform(docs.withColumnsRenamed(temp_names)).drop(*added_columns)
    return result.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )


def _apply_and_update_n_chars(docs: DataFrame, transform) -> DataFrame:
    """Apply a text transform and recompute `n_chars` for rows whose text changed."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    hash_col = unique_column_name(docs, "before")
    edited_df = transform(docs.withColumn(hash_col, xxhash64("text")))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(col(hash_col) == xxhash64("text"), col("n_chars")).otherwise(length)
    return edited_df.withColumn("n_chars", n_chars).drop(hash_col)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the result of every stage")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.tables, arguments.output)
