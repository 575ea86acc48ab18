"""Select a bounded sample of labeled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from bestiary.operators.relational import aggregate
from bestiary.storage.scratch import materialize


def sample_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` rows of ``doc_id`` and boolean ``label``, with a broadcast hint.

    Sampling uses a hash of the id, so it is deterministic. Null labels and labels for ids not in
    ``docs`` are ignored. If a document has multiple labels, the maximum is used.
    """
    typed = labels.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", f"boolean({label_col}) AS label"
    )
    deduped = aggregate(typed.dropna(), ["doc_id"], "max(label) AS label")
    matched = materialize(
        deduped.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # The final top-k runs in a single task, so prefilter to the rows likely to be selected.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = matched.filter(sample_key * matched.count() < 2 * limit + 100)
    return materialize(candidates.orderBy(sample_key, "doc_id").limit(limit)).hint(
        "broadcast"
    )
