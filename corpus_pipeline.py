"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory described in
``bestiary.llm.queries``. All stages but the last return rows of ``docs`` with all their columns.

Every stage treats null text as empty, never truncates text, and returns an empty result for empty
input. Extra columns pass through unchanged, regardless of their names. The three middle stages drop
rows with a null ID. For duplicate IDs, deduplication and mixing keep the row with the maximum text
value, decontamination keeps all rows or none, and the other stages process each row independently.
"""

from pyspark.sql import DataFrame, SparkSession

from bestiary.llm.decontamination import drop_contaminated, find_leaks
from bestiary.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from bestiary.llm.mixing import apply_mix
from bestiary.llm.queries import (
    TOXICITY_THRESHOLD,
    export_tokens,
    production_mix,
    read_table,
    toxicity_model,
)
from bestiary.llm.toxicity import drop_toxic
from bestiary.storage.scratch import RollingCheckpoint


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a vote of their nearest labelled neighbours."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    join = JaccardJoin(docs, shingle_words=5, similarity=0.8)
    return drop_near_duplicates(docs, join.components())


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the source weights."""
    return apply_mix(docs, production_mix(docs))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write each row as tokens; return its ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``."""
    return export_tokens(docs, target)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing to Parquet between stages.

    Token files are written to the new directory ``target``, or to scratch space if it is omitted.
    Each checkpoint is released once the next is written, so at most two copies exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint(spark)
    *selection_stages, (_, output_stage) = STAGES
    for _, stage in selection_stages:
        docs = checkpoint.store(stage, spark, docs, sf_dir)
    return output_stage(spark, docs, sf_dir, target)
