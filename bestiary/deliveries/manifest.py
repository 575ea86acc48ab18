"""Check that a delivery is complete before loading it."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.deliveries.layouts import DELIVERY_TARGETS
from bestiary.functions.scalars import all_non_null
from bestiary.operators.relational import aggregate
from bestiary.sources.raw import RawSources


def check_delivery_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Report each delivery's ``complete`` flag, ``missing`` files and ``completed_at`` time.

    A file counts as received when it first lands with non-null content. Failed fetches have null
    content.
    """
    arrivals_df = aggregate(
        RawSources(spark, source).table("csv_files"),
        ["delivery_id"],
        *(
            f"min(IF(file_name = '{name}' AND content IS NOT NULL, landed_at, NULL)) AS {name}"
            for name in DELIVERY_TARGETS
        ),
    )
    is_complete = all_non_null(DELIVERY_TARGETS)
    missing_files = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in DELIVERY_TARGETS
    )
    return arrivals_df.selectExpr(
        "delivery_id",
        f"{is_complete} AS complete",
        f"array_compact(array({missing_files})) AS missing",
        f"IF({is_complete}, greatest({', '.join(DELIVERY_TARGETS)}), NULL) AS completed_at",
    )
