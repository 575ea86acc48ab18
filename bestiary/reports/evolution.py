"""Reports on evolution chains, steps and ancestry."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.functions.scalars import STATS
from bestiary.operators.bitsets import unpack
from bestiary.operators.hierarchy import (
    ancestor_pairs,
    walk_to_roots,
    plan_ancestor_jumps,
)
from bestiary.operators.joins import lookup, adaptive_skew_join
from bestiary.operators.relational import aggregate, derive, union_all
from bestiary.plans.catalogue import Catalogue, open_catalogue
from bestiary.plans.overview import stat_sheets
from bestiary.reports.moves import games_by_species_move
from bestiary.storage.scratch import materialize

STEP_COLUMNS = (
    "species_id",
    "evolution_id",
    "parent_id",
    "name",
    "parent_name",
    "evolution_trigger",
    "minimum_level",
    "minimum_happiness",
    "trigger_item",
    "held_item",
    "known_move",
    "trade_species",
    "time_of_day",
)


def evolution_chain_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chain's ``members``, root and external parent counts, and whether it branches."""
    species = open_catalogue(spark, folder).read(
        "species", "id", "evolution_chain_id", parent="evolves_from_species_id"
    )
    # Emit each species under both its own id and its parent's, so that parents and children in a
    # chain can be grouped without a self-join.
    stacked = species.filter("evolution_chain_id IS NOT NULL").selectExpr(
        "evolution_chain_id", "stack(2, id, true, parent, false) AS (id, itself)"
    )
    nodes = aggregate(
        stacked,
        ["evolution_chain_id", "id"],
        "bool_or(itself) AS is_member",
        "count_if(NOT itself) AS children",
    )
    return aggregate(
        nodes,
        ["evolution_chain_id"],
        "count_if(is_member) AS member_count",
        "sort_array(collect_list(IF(is_member, id, NULL))) AS members",
        "sum(IF(id IS NULL, children, 0)) AS root_count",
        "sum(IF(id IS NULL OR is_member, 0, children)) AS outside_parents",
        "bool_or(id IS NOT NULL AND children > 1) AS branches",
    )


def evolution_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per parent-to-child step and set of conditions, with ids resolved to names.

    A step with no recorded conditions has one row with a null ``evolution_id``.
    """
    catalogue = open_catalogue(spark, folder)
    species = catalogue.read(
        "species",
        species_id="id",
        name="identifier",
        parent_id="evolves_from_species_id",
    )
    names = species.drop("parent_id")
    steps = lookup(
        species, names.toDF("parent_id", "parent_name"), ["parent_id"], "inner"
    )

    conditions = catalogue.read("evolutions").withColumnsRenamed(
        {"id": "evolution_id", "evolved_species_id": "species_id"}
    )
    moves = catalogue.read("moves", known_move_id="id", known_move="identifier")
    enriched = lookup(conditions, moves, ["known_move_id"])
    enriched = lookup(
        enriched, names.toDF("trade_species_id", "trade_species"), ["trade_species_id"]
    )

    # Use an inner join plus an anti join: an outer join could not split a skewed species with very
    # many conditions.
    unmatched_steps = steps.join(
        conditions.select("species_id").distinct(), "species_id", "left_anti"
    )
    return union_all(
        [lookup(enriched, steps, ["species_id"], "inner"), unmatched_steps]
    ).select(*STEP_COLUMNS)


def evolution_stat_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change in each base stat and in their total from a parent species to its child.

    A species is represented by its default form with the lowest id.
    """
    catalogue = open_catalogue(spark, folder)
    default_forms = catalogue.read("forms", "id", "species_id", "is_default").filter(
        "is_default"
    )
    main_forms = aggregate(default_forms, ["species_id"], "min(id) AS form_id")
    gain_cols = {f"{stat}_gain": stat for stat in STATS.values()} | {
        "total_gain": "base_stat_total"
    }
    species = (
        catalogue.read("species", species_id="id", parent_id="evolves_from_species_id")
        .join(main_forms, "species_id")
        .join(stat_sheets(catalogue), "form_id", "left")
        .selectExpr(
            "species_id", "parent_id", f"struct({', '.join(gain_cols.values())}) AS own"
        )
    )
    parents = species.selectExpr("species_id AS parent_id", "own AS parent")
    return lookup(species, parents, ["parent_id"], "inner").selectExpr(
        "species_id",
        "parent_id",
        *(
            f"bigint(own.{stat}) - parent.{stat} AS {gain}"
            for gain, stat in gain_cols.items()
        ),
    )


def evolution_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each species' root ancestor (``root_id``), ``depth`` and lineage ``status``.

    The status is ``rooted``, ``broken`` (unknown parent) or ``cyclic`` (no root).
    """
    lineages = walk_to_roots(_parent_links(open_catalogue(spark, folder)))
    return lineages.selectExpr(
        "node AS species_id", "status", "root AS root_id", "int(depth) AS depth"
    )


def evolution_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Return every species-ancestor pair with its ``distance``, which is 1 for the parent."""
    pairs = ancestor_pairs(_parent_links(open_catalogue(spark, folder)))
    return pairs.selectExpr("node AS species_id", "ancestor AS ancestor_id", "distance")


def inherited_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the moves a species can only inherit from an earlier stage, per game it appears in.

    ``ancestor_id`` and ``distance`` identify the nearest stage that learns the move in that game.
    Only that nearest ancestor is tracked, so a deep lineage costs a few extra iterations rather
    than a row for every ancestor and move.
    """
    catalogue = open_catalogue(spark, folder)
    learned_moves = materialize(games_by_species_move(catalogue))
    known_moves = derive(learned_moves, ancestor_id="species_id", distance="0")
    for jumps in plan_ancestor_jumps(materialize(_parent_links(catalogue))):
        known_moves = known_moves.unionByName(
            materialize(_find_moves_from_ancestors(known_moves, jumps))
        )
    species_games = aggregate(
        learned_moves, ["species_id", "block"], "bit_or(games) AS present"
    )
    inherited = lookup(
        known_moves.filter("distance > 0"),
        species_games,
        ["species_id", "block"],
        "inner",
    )
    return unpack(inherited, "games & present", "version_group_id").selectExpr(
        "species_id",
        "version_group_id",
        "move_id",
        "ancestor_id",
        "int(distance) AS distance",
    )


def _find_moves_from_ancestors(known_moves: DataFrame, jumps: DataFrame) -> DataFrame:
    """Return new moves inherited via ``jumps``, each from the nearest ancestor in each game."""
    self_jumps = jumps.selectExpr("node", "node AS stop", "0 AS distance").distinct()
    all_jumps = jumps.unionByName(self_jumps).selectExpr(
        "node", "stop AS species_id", "distance AS away"
    )
    candidates = adaptive_skew_join(all_jumps, known_moves, ["species_id"], "inner")
    nearer_games_expr = """bit_or(games) OVER (PARTITION BY node, move_id, block ORDER BY away
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    new_moves = derive(
        candidates, games=f"games & ~coalesce({nearer_games_expr}, 0)"
    ).filter("away > 0 AND games != 0")
    return derive(new_moves, species_id="node", distance="away + distance").select(
        *known_moves.columns
    )


def _parent_links(catalogue: Catalogue) -> DataFrame:
    return catalogue.read("species", node="id", parent="evolves_from_species_id")
