"""Paths, URLs and Base64 encoding for form sprites and artwork."""

from typing import NamedTuple

SPRITE_BASE_URL = "https://assets.example/sprites/"


class SpriteVariant(NamedTuple):
    """A sprite variant's name, directory and column in ``sprites``."""

    name: str
    folder: str
    column: str


SPRITE_VARIANTS = (
    SpriteVariant("front", "", "front_default"),
    SpriteVariant("shiny", "shiny/", "front_shiny"),
    SpriteVariant("back", "back/", "back_default"),
)


def sprite_path(form_id: str, variant: SpriteVariant) -> str:
    """Return the path of a form's sprite variant, relative to the sprite directory."""
    return f"concat('{variant.folder}', CAST({form_id} AS string), '.png')"


def artwork_url(form_id: str) -> str:
    """Return the URL of the full-size artwork, which is linked rather than stored."""
    return f"concat('{SPRITE_BASE_URL}other/official-artwork/', CAST({form_id} AS string), '.png')"


def parse_form_id(path: str) -> str:
    """Extract the trailing form id from a path. Validate the path with ``parse_sprite_variant``."""
    return rf"try_cast(regexp_substr({path}, r'-?[0-9]+(?=\.png\z)') AS bigint)"


def parse_sprite_variant(path: str, form_id: str) -> str:
    """Return the variant whose path for this form exactly matches ``path``, or null."""
    branches = " ".join(
        f"WHEN {sprite_path(form_id, v)} THEN '{v.name}'" for v in SPRITE_VARIANTS
    )
    return f"CASE {path} {branches} END"


def to_base64(content: str) -> str:
    """Encode as standard Base64 without Spark's default line wrapping; empty input returns null."""
    return f"IF(length({content}) > 0, replace(base64({content}), chr(13) || chr(10)), NULL)"
