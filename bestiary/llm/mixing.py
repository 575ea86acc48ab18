"""Mix sources to target weights, using balanced sampling with the cube method.

At a sampling rate of 1.3, every document in a source is included once, and a second time with
probability 0.3. Independent sampling can miss the target badly when document sizes vary widely. The
cube method balances the sample so each source's word and document counts match their expectations.
"""

from collections.abc import Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, try_divide, when

from bestiary.llm.cube import LANDING_UNITS, run_flight_phase, land
from bestiary.llm.documents import (
    select_distinct_documents,
    deduplicate_by_doc_id,
    select_text_rows,
)
from bestiary.llm.tasks import Columns, map_chunks, map_groups
from bestiary.llm.words import Words
from bestiary.operators.joins import lookup
from bestiary.operators.numbering import with_position
from bestiary.operators.relational import aggregate, derive, union_all
from bestiary.storage.scratch import materialize

# Null-safe join key for the source, so documents with a null source still match in joins.
_STRATUM_EXPR = "coalesce(concat('=', source), '') AS stratum"
_SAMPLE_SCHEMA = (
    "doc_id bigint, stratum string, size bigint, buckets bigint, chance double"
)


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight``, cycling ``pattern`` in code point order, nulls last."""
    sources = (
        select_text_rows(docs, "source")
        .selectExpr("source IS NULL AS unnamed", "source")
        .distinct()
    )
    weight = lit(list(map(float, pattern)))[(col("position") - 1) % len(pattern)]
    return with_position(sources, "unnamed", "source").select(
        "source", weight.alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    bucket_documents: int = 2_000,
) -> DataFrame:
    """Compute each document's copy count so that source word counts follow ``weights``.

    The mix has ``budget`` times the corpus word count. Each source is capped at ``max_copies``
    times its size, and any shortfall is redistributed to the others by weight. ``weights`` has
    columns ``source`` and ``weight``; sources without a positive weight contribute nothing, and
    duplicate sources use the maximum weight. Each source is sampled in buckets of about
    ``bucket_documents``. The result is deterministic, regardless of row order or partitioning.

    Returns one row per document: ``doc_id``, ``size`` in words, ``source_size``, the source's
    ``target``, ``taken`` (sampled words, including repeats) and ``copies``.

    Null or empty texts have size 0, and a source with only such texts contributes nothing. A null
    source is treated like any other. Rows with a null id are dropped, and duplicate ids keep only
    the maximum text value. Empty input returns no rows. Texts are never truncated, and other
    columns are ignored.
    """
    if bucket_documents < 2 * LANDING_UNITS:
        raise ValueError(f"A bucket must have room for {2 * LANDING_UNITS} documents.")
    texts = select_distinct_documents(docs, _STRATUM_EXPR)
    doc_sizes = materialize(
        map_chunks(
            texts, _compute_document_sizes, "doc_id bigint, stratum string, size bigint"
        )
    )
    sources = aggregate(
        doc_sizes, ["stratum"], "sum(size) AS source_size", "count(*) AS documents"
    )
    max_weights = aggregate(weights, [_STRATUM_EXPR], "double(max(weight)) AS weight")
    weighted = derive(
        sources.join(max_weights, "stratum", "left"), weight="greatest(weight, 0)"
    )
    targets = derive(
        _with_targets(materialize(weighted), budget, max_copies),
        rate="coalesce(try_divide(target, source_size), 0)",
        buckets=f"ceil(documents / {bucket_documents})",
    )
    doc_rates = lookup(doc_sizes, targets, ["stratum"])
    candidates = doc_rates.selectExpr(
        "doc_id", "stratum", "size", "buckets", "rate % 1 AS chance"
    )
    sampled = _draw_balanced_sample(
        candidates.filter("chance > 0"), seed, bucket_documents
    )
    copies = "int(floor(rate) + coalesce(chance, 0))"
    mix = derive(
        doc_rates.join(sampled, "doc_id", "left"),
        taken=f"size * {copies}",
        copies=copies,
    )
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each document by its ``mix_sources`` copy count, preserving its id and all columns."""
    rows = deduplicate_by_doc_id(docs).select("doc_id", struct("*").alias("row"))
    copy_counts = materialize(mix.select("doc_id", "copies").filter("copies > 0"))
    joined = lookup(rows, copy_counts, ["doc_id"], "inner")
    return joined.selectExpr("row", "explode(sequence(1, copies))").select("row.*")


def _compute_document_sizes(chunk: pa.RecordBatch) -> Columns:
    sizes = Words(chunk["text"]).counts
    return {"doc_id": chunk["doc_id"], "stratum": chunk["stratum"], "size": sizes}


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    Increases the words per unit of weight until the uncapped sources use up the remaining budget.
    """
    weight = col("weight")
    size = col("source_size")
    cap, level = size * float(max_copies), 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = F.sum(size) * budget - F.sum(when(is_capped, cap).otherwise(0))
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(weight * level, cap))
        level = next_level


def _draw_balanced_sample(
    candidates: DataFrame, seed: int, bucket_documents: int
) -> DataFrame:
    """Return ``doc_id`` and a ``chance`` of 1 for each sampled document.

    The flight phase runs independently per bucket and leaves a few documents undecided. These are
    merged into far fewer buckets each round, until a source has a single bucket and the landing
    phase resolves the rest.
    """
    samples = []
    for level in count():
        bucketed = derive(
            candidates, bucket=f"pmod(xxhash64(doc_id, {seed}, {level}), buckets)"
        )
        balance = partial(_balance_bucket, seeds=[seed, level])
        balanced = materialize(
            map_groups(bucketed, ["stratum", "bucket"], balance, _SAMPLE_SCHEMA)
        )
        samples.append(balanced.filter("chance = 1").select("doc_id", "chance"))
        candidates = derive(
            balanced.filter("chance > 0 AND chance < 1"),
            buckets=f"ceil(buckets * {LANDING_UNITS} / {bucket_documents})",
        )
        if candidates.isEmpty():
            return union_all(samples)


def _balance_bucket(bucket: pa.Table, seeds: list[int]) -> Columns:
    # Process large documents first, so that those left undecided at the end are small.
    bucket = bucket.sort_by([("size", "descending"), ("doc_id", "ascending")])
    rng = np.random.default_rng(
        [seed % 2**64 for seed in (*seeds, bucket["doc_id"][0].as_py())]
    )
    sizes = bucket["size"].to_numpy()
    probabilities = run_flight_phase(bucket["chance"].to_numpy(), sizes, rng)
    if bucket["buckets"][0].as_py() == 1:
        probabilities = land(probabilities, sizes, rng)
    return {name: bucket[name] for name in bucket.column_names} | {
        "chance": probabilities
    }
