"""Join sprite files from the image folder to their forms."""

from pyspark.sql import DataFrame

from bestiary.functions.pictures import (
    SPRITE_VARIANTS,
    artwork_url,
    parse_form_id,
    sprite_path,
    parse_sprite_variant,
)
from bestiary.operators.relational import aggregate, derive, stack


def get_expected_sprites(form_ids: DataFrame) -> DataFrame:
    """Return the ``form_id``, ``variant`` and ``path`` of the three sprites expected per form."""
    paths = (
        (f"'{variant.name}'", sprite_path("form_id", variant))
        for variant in SPRITE_VARIANTS
    )
    return form_ids.toDF("form_id").selectExpr(
        "form_id", stack(paths, "variant", "path")
    )


def match_sprite_files(files: DataFrame) -> DataFrame:
    """Return the files that exactly match a sprite path, with their ``form_id`` and ``variant``."""
    with_form_id = derive(files, form_id=parse_form_id("path"))
    return derive(with_form_id, variant=parse_sprite_variant("path", "form_id")).filter(
        "variant IS NOT NULL"
    )


def attach_sprites(form_ids: DataFrame, files: DataFrame) -> DataFrame:
    """Return one sprites row per form; a missing, failed or empty file leaves its column null.

    ``last_landed_at`` is stored alongside the table's columns for streams that add images later.
    """
    # Paths are unique, so map-side aggregation would sort all bytes without shrinking the shuffle.
    non_empty_files = (
        match_sprite_files(files).filter("length(content) > 0").repartition("form_id")
    )
    content_exprs = (
        f"max(IF(variant = '{v.name}', content, NULL)) AS {v.column}"
        for v in SPRITE_VARIANTS
    )
    sprites = aggregate(
        non_empty_files, ["form_id"], *content_exprs, "max(landed_at) AS last_landed_at"
    )
    # Avoid a broadcast join: file sizes underestimate the memory that images use.
    joined = form_ids.toDF("form_id").join(sprites.hint("merge"), "form_id", "left")
    return joined.selectExpr(
        "form_id",
        *(variant.column for variant in SPRITE_VARIANTS),
        f"{artwork_url('form_id')} AS official_artwork_url",
        "last_landed_at",
    )
