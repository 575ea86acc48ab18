"""Ingest and monitor the learnset feed, handling late, duplicate and out-of-order records."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.audits.learnsets import with_rejection_reason
from bestiary.concurrency import run_concurrently
from bestiary.functions.scalars import utc_hour
from bestiary.operators.bitsets import bitset_agg, block_index
from bestiary.operators.relational import aggregate, derive
from bestiary.plans.tables import LEARNSETS
from bestiary.plans.validation import validate
from bestiary.sources.raw import RawSources
from bestiary.storage.merge import build_range_predicate, merge_into
from bestiary.storage.scratch import materialize
from bestiary.storage.store import Change, Store
from bestiary.streaming.runner import DEFAULT_TRIGGER, TriggerConfig, run_stream

_LINE_COLUMNS = ("line_no", "form_id", "version_group_id", "move_id", "method_id")
FEED_HOURS = "feed_hours"
FEED_LINES = "feed_lines"


def stream_learnset_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert the feed into ``learnsets`` and return the table, including ``line_no``.

    The table matches a batch load of all records received so far: for each key, the lowest line
    number takes precedence regardless of arrival order. Rejected records are inserted into
    ``learnsets_rejected``, once per line number.
    """
    store = Store(spark, target)

    def stage_batch(batch_df: DataFrame) -> list[Change]:
        validated_df = validate(LEARNSETS, batch_df, RawSources(spark, source))
        valid_df = validated_df.filter("reason IS NULL").drop("reason")
        rejected_df = validated_df.filter("reason IS NOT NULL").select(
            "line_no", "reason", *LEARNSETS.column_names
        )
        # Rows loaded from a batch delivery have no line number, so the feed overwrites them.
        is_earlier = "old.line_no IS NULL OR new.line_no < old.line_no"
        update_exprs = {"level": "new.level", "line_no": "new.line_no"}
        return run_concurrently(
            spark,
            lambda: merge_into(
                store, LEARNSETS.name, valid_df, LEARNSETS.key, update_exprs, is_earlier
            ),
            lambda: merge_into(
                store, LEARNSETS.rejected_name, rejected_df, ["line_no"]
            ),
        )

    stream_df = RawSources(spark, source).stream("learnsets", trigger.files_per_batch)
    run_stream(
        "learnset_ingest",
        stream_df.selectExpr(*_LINE_COLUMNS, "level"),
        store,
        stage_batch,
        trigger,
    )
    return store.read(LEARNSETS.name)


def stream_learnset_feed_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain ``feed_hours``: counts of rows, distinct lines and invalid lines per UTC hour sent.

    To deduplicate across batches, ``feed_lines`` tracks the lines seen in each hour as bitmaps of
    64 consecutive line numbers. Only newly set bits increment the line counts.
    """
    store = Store(spark, target)
    metrics = ("row_count", "line_count", "unusable_lines")
    increment_exprs = {metric: f"old.{metric} + new.{metric}" for metric in metrics}
    bitwise_or_exprs = {
        column: f"old.{column} | new.{column}" for column in ("seen", "unusable")
    }

    def stage_batch(batch_df: DataFrame) -> list[Change]:
        blocks_df = materialize(_line_blocks(batch_df, RawSources(spark, source)))
        bitmaps_df = blocks_df.drop("row_count")
        increments_df = _hourly_increments(blocks_df, store.find(FEED_LINES))
        return run_concurrently(
            spark,
            lambda: merge_into(
                store, FEED_LINES, bitmaps_df, ["block", "hour_start"], bitwise_or_exprs
            ),
            lambda: merge_into(
                store, FEED_HOURS, increments_df, ["hour_start"], increment_exprs
            ),
        )

    stream_df = RawSources(spark, source).stream("learnsets", trigger.files_per_batch)
    with_hour_df = stream_df.selectExpr(
        *_LINE_COLUMNS, f"{utc_hour('sent_at')} AS hour_start"
    )
    run_stream("learnset_feed_monitor", with_hour_df, store, stage_batch, trigger)
    return store.read(FEED_HOURS)


def _line_blocks(batch_df: DataFrame, sources: RawSources) -> DataFrame:
    return aggregate(
        with_rejection_reason(batch_df, sources),
        [block_index("line_no"), "hour_start"],
        "count(*) AS row_count",
        f"{bitset_agg('line_no')} AS seen",
        f"{bitset_agg('line_no', where='fault IS NOT NULL')} AS unusable",
    )


def _hourly_increments(blocks_df: DataFrame, state_df: DataFrame | None) -> DataFrame:
    if state_df is not None:
        previous_df = state_df.filter(
            build_range_predicate(blocks_df, "block")
        ).selectExpr(
            "block", "hour_start", "seen AS was_seen", "unusable AS was_unusable"
        )
        blocks_df = derive(
            blocks_df.join(previous_df, ["block", "hour_start"], "left"),
            seen="seen & ~coalesce(was_seen, 0L)",
            unusable="unusable & ~coalesce(was_unusable, 0L)",
        )
    return aggregate(
        blocks_df,
        ["hour_start"],
        "sum(row_count) AS row_count",
        "sum(bit_count(seen)) AS line_count",
        "sum(bit_count(unusable)) AS unusable_lines",
    )
