"""Input normalization and deduplication shared by all corpus operators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, struct, to_json

from bestiary.operators.sizes import fits_broadcast
from bestiary.storage.scratch import materialize, materialize_and_release

# Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD.
TEXT_EXPR = "make_valid_utf8(coalesce(CAST(text AS string), ''))"


def select_text_rows(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, normalized ``text`` and ``extra_exprs`` from rows with a non-null id."""
    valid_docs = docs.filter("doc_id IS NOT NULL")
    return valid_docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", f"{TEXT_EXPR} AS text", *extra_exprs
    )


def select_distinct_documents(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Apply ``select_text_rows`` and deduplicate by ``doc_id``."""
    return deduplicate_by_doc_id(select_text_rows(docs, *extra_exprs))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text for each ``doc_id``.

    Duplicates are rare, so they are detected from the id column alone and only their texts are
    shuffled. Falls back to a full shuffle if there are too many duplicate ids to broadcast.
    """
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    rows = docs.select("doc_id", struct("*").alias("row"))
    duplicate_ids = materialize(duplicate_ids)
    if not fits_broadcast(duplicate_ids):
        return _max_row_per_doc_id(rows).select("row.*")
    broadcast_ids = duplicate_ids.toDF("listed").hint("broadcast")
    join_condition = expr("doc_id <=> listed")
    deduplicated = materialize_and_release(
        _max_row_per_doc_id(rows.join(broadcast_ids, join_condition, "left_semi"))
    )
    return (
        rows.join(broadcast_ids, join_condition, "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def _max_row_per_doc_id(rows: DataFrame) -> DataFrame:
    """Return the ``row`` with the greatest text per ``doc_id``, breaking ties on other columns."""
    sort_key = struct("row.text", to_json("row"))
    return rows.groupBy("doc_id").agg(max_by("row", sort_key).alias("row"))
