"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory. All but
the last return the retained rows with the ``documents`` schema.

No stage truncates text, and every stage returns an empty DataFrame for empty input. Extra columns,
whatever their names, pass through the first four stages and are ignored by the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm import pii
from factorloom.llm.decontamination import drop_contaminated
from factorloom.llm.language import LanguageModel, has_letter
from factorloom.llm.near_duplicates import drop_duplicates
from factorloom.llm.packing import pack_documents, build_training_sequences
from factorloom.sources.scratch import self_cleaning, stored


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    The filter ignores a row's own label and treats duplicate rows identically. Raises ValueError
    if there is text to classify but none of it is labelled, since every row would be dropped.
    """
    model = LanguageModel.fit(docs)
    if not model.samples and not docs.filter(has_letter("text")).isEmpty():
        raise ValueError("no document has a lang to learn from")
    return model.keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each cluster of exact and near duplicates.

    Null and empty texts count as duplicates of each other. Rows are also deduplicated by id, even
    if their texts differ. All rows with a null id are kept.
    """
    return drop_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a ``benchmark`` item.

    Null and empty texts are kept. Rows with the same id (even null) are kept or dropped together.
    """
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. Preserves all rows and null texts."""
    masked = docs.withColumn("text", pii.redact("text"))
    return masked.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence; null text counts as empty."""
    # Limit memory use, since the earlier stages already occupy much of the executor memory.
    return pack_documents(docs, frugal=True)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


@self_cleaning
def run(spark: SparkSession, sf_dir: str, sequences: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the sequence position of each chunk.

    Each stage's output is materialized as Parquet in the shared directory and released at the end.
    If ``sequences`` is set, the sequences' token ids are written to that path, which must be new.
    """
    tables = [spark.read.parquet(f"{sf_dir}/documents.parquet")]
    for _, stage in STAGES:
        tables.append(stored(stage(spark, tables[-1], sf_dir)))
    *_, cleaned_docs, chunk_positions = tables
    if sequences:
        build_training_sequences(cleaned_docs, frugal=True).write.parquet(sequences)
    return chunk_positions
