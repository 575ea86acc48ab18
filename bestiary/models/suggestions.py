"""Suggest moves that are likely to be missing from a form's learnset."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.operators.joins import lookup
from bestiary.operators.numbering import with_position
from bestiary.operators.relational import aggregate, derive, spread
from bestiary.plans.catalogue import Catalogue, open_catalogue
from bestiary.storage.scratch import materialize

# A form's peer groups in priority order: same species, same most common move type, all forms.
_PEER_GROUPS_EXPR = (
    "stack(3, 1, species_id, 2, favourite_type, 3, 0L) AS (closeness, circle)"
)
_PEER_GROUP_KEY = ("closeness", "circle")
# Long ranges of ranking positions are split into chunks of this size and distributed across tasks.
_CHUNK_SIZE = 1024


def suggest_missing_moves(
    spark: SparkSession, folder: str, count: int = 10, hold_out: bool = True
) -> DataFrame:
    """Return each form's most likely missing moves, with the best at ``position`` 1.

    Moves learned by other forms of the same species rank first, then those of forms with the same
    most common move type, then all others. Within a peer group, moves learned by more forms rank
    higher.

    With ``hold_out``, form-move pairs whose ids end in the same digit are excluded from the input,
    so quality can be measured by how many of them are recovered as suggestions.
    """
    catalogue = open_catalogue(spark, folder)
    pairs = catalogue.summarise("learnsets", ["form_id", "move_id"])
    if hold_out:
        pairs = pairs.filter("abs(form_id % 10) != abs(move_id % 10)")
    form_moves = materialize(pairs)
    profiles = materialize(_build_form_profiles(form_moves, catalogue))

    group_moves = lookup(form_moves, profiles, ["form_id"], "inner").selectExpr(
        "move_id", _PEER_GROUPS_EXPR
    )
    move_rarity = aggregate(
        group_moves.filter("circle IS NOT NULL"),
        [*_PEER_GROUP_KEY, "move_id"],
        "-count(*) AS rarity",
    )
    ranking = with_position(move_rarity, *_PEER_GROUP_KEY, "rarity", "move_id")

    positions = _get_candidate_positions(profiles, ranking, count)
    candidates = lookup(
        positions, ranking.selectExpr("position", "move_id"), ["position"], "inner"
    )
    # Give a form's existing moves position 0 so that they are filtered out below.
    best_positions = aggregate(
        candidates.unionByName(derive(form_moves, position="0L")),
        ["form_id", "move_id"],
        "min(position) AS place",
    )
    ranked = derive(
        best_positions.filter("place > 0"),
        position="row_number() OVER (PARTITION BY form_id ORDER BY place)",
    )
    return ranked.filter(f"position <= {count:d}").selectExpr(
        "form_id", "position", "move_id"
    )


def _build_form_profiles(form_moves: DataFrame, catalogue: Catalogue) -> DataFrame:
    typed_moves = lookup(
        form_moves, catalogue.read("moves", "type_id", move_id="id"), ["move_id"]
    )
    move_stats = aggregate(
        typed_moves,
        ["form_id"],
        "count(*) AS moves",
        "mode(type_id, true) AS favourite_type",
    )
    # Skip the species peer group for single-form species, since it cannot provide new moves.
    forms = catalogue.read("forms", "species_id", form_id="id")
    multi_form_species = aggregate(forms, ["species_id"], "count(*) AS forms").filter(
        "forms > 1"
    )
    return move_stats.join(
        lookup(forms, multi_form_species, ["species_id"], "left_semi"),
        "form_id",
        "left",
    )


def _get_candidate_positions(
    profiles: DataFrame, ranking: DataFrame, count: int
) -> DataFrame:
    """Return the ranking positions that may contain each form's suggestions.

    For a form with n moves, the top n + ``count`` moves of a peer group include at least ``count``
    new ones. Later positions and broader groups can then be pruned without changing the result.
    """
    group_extents = aggregate(
        ranking, _PEER_GROUP_KEY, "min(position) AS first", "count(*) AS size"
    )
    peer_groups = profiles.selectExpr(
        "form_id", f"moves + {count:d} AS enough", _PEER_GROUPS_EXPR
    )
    ranges = derive(
        lookup(peer_groups, group_extents, _PEER_GROUP_KEY, "inner"),
        last="first + least(size, enough) - 1",
        widest="min(IF(size >= enough, closeness, NULL)) OVER (PARTITION BY form_id)",
    )
    chunks = ranges.filter("widest IS NULL OR closeness <= widest").selectExpr(
        "form_id", "last", f"explode(sequence(first, last, {_CHUNK_SIZE})) AS start"
    )
    return spread(chunks, "form_id", "start").selectExpr(
        "form_id",
        f"explode(sequence(start, least(start + {_CHUNK_SIZE - 1}, last))) AS position",
    )
