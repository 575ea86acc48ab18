"""Jobs that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``,
``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``,
``html``). Each job reports on every document; large outputs are returned as digests.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from bestiary.llm.decontamination import contamination_report, find_leaks
from bestiary.llm.html_text import extract_main_text
from bestiary.llm.jaccard_join import JaccardJoin
from bestiary.llm.mixing import cyclic_weights, mix_sources
from bestiary.llm.quality import assess_quality
from bestiary.llm.substring_dedup import remove_repeated_passages
from bestiary.llm.token_counts import count_tokens, list_token_files
from bestiary.llm.token_files import read_token_files, write_token_files
from bestiary.llm.tokenizing import Encoder
from bestiary.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from bestiary.storage.folder import Folder
from bestiary.storage.scratch import scratch_path

TOXICITY_THRESHOLD = 0.7
# Hold out the labels of a third of the documents to evaluate the toxicity model.
HOLDOUT_CONDITION = "crc32(CAST(CAST(doc_id AS string) AS binary)) % 3 = 1"
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2
VOCABULARY, END_ID = "word_bpe_49k.json", 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(Folder(spark, folder).path(f"{name}.parquet"))


def default_vocabulary() -> str:
    """Return the path of the production vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the folder's labels, excluding the holdout set."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return fit_toxicity(docs, labels.filter(f"NOT ({HOLDOUT_CONDITION})"))


def production_mix(docs: DataFrame) -> DataFrame:
    """Run ``mix_sources`` with the production weights and budget."""
    return mix_sources(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES
    )


def export_tokens(
    docs: DataFrame, target: str | None = None, vocabulary: str | None = None
) -> DataFrame:
    """Write token files to ``target`` (scratch space by default) and summarize their contents."""
    spark = docs.sparkSession
    target = target or scratch_path(spark, "tokens")
    write_token_files(docs, target, Encoder(vocabulary or default_vocabulary(), END_ID))
    exported = read_token_files(spark, target)
    return exported.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50+ words that occur in an earlier document and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=50
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing edits to up to 20% of its words."""
    docs = read_table(spark, folder, "documents")
    return contamination_report(
        docs, find_leaks(docs, read_table(spark, folder, "benchmark"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Mark each document as kept or rejected using the base rules and rules learned from labels."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assess_quality(docs, labels).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule_no"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and its similarity to the nearest labelled example."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, toxicity_model(docs, folder)).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
        "coalesce(get(evidence, 0).similarity, 0) AS nearest_similarity",
    )


def token_export(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write indexed token files, then read them back to get each document's offset and checksum."""
    return export_tokens(read_table(spark, folder, "documents"), target, vocabulary)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many copies of each document to sample for a mix 1.5 times the corpus size."""
    return production_mix(read_table(spark, folder, "documents"))


def flat_token_counts(
    spark: SparkSession, folder: str, end_id: int, id_bytes: int = 2
) -> DataFrame:
    """Count the tokens per document in a folder of unindexed ``.bin`` files."""
    return count_tokens(list_token_files(spark, folder), end_id, id_bytes)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    docs = read_table(spark, folder, "documents")
    return JaccardJoin(docs, shingle_words=3, similarity=0.9).components()
