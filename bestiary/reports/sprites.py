"""Sprite coverage, download status and Base64 encoding."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.functions.pictures import SPRITE_BASE_URL, SPRITE_VARIANTS, to_base64
from bestiary.operators.relational import aggregate, derive
from bestiary.plans.catalogue import open_catalogue
from bestiary.plans.sprites import get_expected_sprites
from bestiary.sources.raw import RawSources


def sprite_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with ``form_count``, form counts per sprite variant and ``total_bytes``."""
    catalogue = open_catalogue(spark, folder)
    counts = {
        f"with_{v.name}": f"count_if(variant = '{v.name}')" for v in SPRITE_VARIANTS
    }
    metrics = counts | {"total_bytes": "sum(byte_count)"}
    by_form = aggregate(
        catalogue.picture_sizes(),
        ["form_id"],
        *(f"{expr} AS {name}" for name, expr in metrics.items()),
    )
    forms = catalogue.ids("forms").toDF("form_id").join(by_form, "form_id", "left")
    return forms.selectExpr(
        "count(*) AS form_count",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metrics),
    )


def sprite_fetch_list(spark: SparkSession, source: str) -> DataFrame:
    """List expected sprites with their ``url`` and ``status``: missing, failed, empty or stored."""
    sources = RawSources(spark, source)
    landed = sources.table("sprite_files").selectExpr(
        "path", "bigint(length(content)) AS size", "true AS landed"
    )
    sprites = get_expected_sprites(sources.ids("forms")).join(landed, "path", "left")
    return sprites.selectExpr(
        "form_id",
        "variant",
        "path",
        f"'{SPRITE_BASE_URL}' || path AS url",
        """CASE
            WHEN landed IS NULL THEN 'missing'
            WHEN size IS NULL THEN 'failed'
            WHEN size = 0 THEN 'empty'
            ELSE 'stored' END AS status""",
        "IF(size > 0, size, NULL) AS byte_count",
    )


def sprite_base64_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return each file ``encoded`` as single-line Base64 for text transport, then ``decoded``."""
    files = RawSources(spark, source).table("sprite_files")
    encoded = files.selectExpr("path", f"{to_base64('content')} AS encoded")
    return derive(encoded, decoded="unbase64(encoded)")
