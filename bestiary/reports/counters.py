"""Rank the best attacking forms against each defending type combination."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bestiary.operators.bitsets import unpack
from bestiary.operators.joins import join_list, lookup
from bestiary.operators.relational import aggregate, derive
from bestiary.plans.catalogue import Catalogue, open_catalogue
from bestiary.reports.moves import DAMAGING_MOVE_FILTER, games_by_move
from bestiary.reports.types import TYPE_PAIR, pair_matchups
from bestiary.storage.scratch import materialize


def best_counters(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the top ``count`` forms by score and their best move, per game and defending type pair.

    The ``score`` is the move's power times the form's matching attack stat times the type factor.
    Scores are compared as exact decimals. Ties are broken by lowest move id, then lowest form id.

    A defender applies the same factor to all attacks of one type, so only the top ``count`` forms
    per game and attacking type can rank. Only those candidates are joined to the matchups.
    """
    catalogue = open_catalogue(spark, folder)
    candidates = _top_n_per_group(
        _strongest_attacks(catalogue),
        ["version_group_id", "attack_type_id"],
        "strength",
        count,
    )
    matchups = materialize(pair_matchups(catalogue).filter("exact_factor > 0"))
    score_expr = "CAST(strength AS decimal(19)) * exact_factor"
    group_cols = ["version_group_id", *TYPE_PAIR]
    best_moves = aggregate(
        join_list(candidates, matchups, ["attack_type_id"]),
        [*group_cols, "form_id"],
        f"min(struct(-{score_expr}, move_id)).move_id AS move_id",
        f"max({score_expr}) AS exact",
    )
    return _top_n_per_group(best_moves, group_cols, "exact", count).selectExpr(
        *group_cols, "position", "form_id", "move_id", "double(exact) / 10000 AS score"
    )


def _strongest_attacks(catalogue: Catalogue) -> DataFrame:
    """Return the best move per form, game and attacking type; ``strength`` omits type factors."""
    moves = catalogue.read(
        "moves", "power", "damage_class", move_id="id", attack_type_id="type_id"
    )
    stats = catalogue.pivot("form_stats", {2: "physical", 4: "special"}, base_stat="{}")
    damaging_moves = moves.filter(f"{DAMAGING_MOVE_FILTER} AND power > 0")
    attacks = lookup(games_by_move(catalogue), damaging_moves, ["move_id"], "inner")
    scored_attacks = derive(
        lookup(attacks, stats, ["form_id"], "inner"),
        strength="bigint(power) * IF(damage_class = 'physical', physical, special)",
    )
    return aggregate(
        unpack(scored_attacks.filter("strength > 0"), "games", "version_group_id"),
        ["form_id", "version_group_id", "attack_type_id"],
        # Pack strength and the lowest-id tiebreaker into one numeric key to avoid a sort.
        f"max_by(move_id, CAST(strength AS decimal(19)) * {2**64} - move_id) AS move_id",
        "max(strength) AS strength",
    )


def _top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_col: str, count: int
) -> DataFrame:
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_col} DESC, form_id)"
    return derive(df, position=rank_expr).filter(f"position <= {count:d}")
