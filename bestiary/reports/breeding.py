"""Breeding compatibility reports. Species are compatible if they share an egg group.

There are few egg groups and each is very large, so these reports operate on groups to avoid
enumerating all species pairs within a group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bestiary.functions.graphs import reachable_nodes_by_step, min_steps_to
from bestiary.operators.bitsets import bitset_contains, unpack
from bestiary.operators.hierarchy import connected_components
from bestiary.operators.joins import join_list, lookup, adaptive_skew_join
from bestiary.operators.overlap import overlap_counts
from bestiary.operators.relational import aggregate, derive, spread, union_all
from bestiary.plans.catalogue import Catalogue, open_catalogue
from bestiary.reports.moves import games_by_species_move
from bestiary.storage.scratch import materialize

INHERITED = "inherited"


def species_with_groups(catalogue: Catalogue) -> DataFrame:
    """Return the ``name``, sorted ``egg_group_ids`` and their ``egg_groups`` per ``species_id``."""
    groups = catalogue.read("egg_groups", egg_group_id="id", egg_group="identifier")
    memberships = catalogue.lines("species_egg_groups", "species_id", "egg_group_id")
    groups_by_species = aggregate(
        join_list(memberships, groups, ["egg_group_id"]),
        ["species_id"],
        "sort_array(collect_set(struct(egg_group_id, egg_group))) AS found",
    )
    species = catalogue.read("species", species_id="id", name="identifier")
    return species.join(groups_by_species, "species_id", "left").selectExpr(
        "species_id",
        "name",
        "coalesce(found.egg_group_id, array()) AS egg_group_ids",
        "coalesce(found.egg_group, array()) AS egg_groups",
    )


def species_egg_group_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the egg group ids and names of every species; both arrays may be empty."""
    return species_with_groups(open_catalogue(spark, folder))


def breeding_partners_of_species(
    spark: SparkSession, folder: str, name: str = "thistlenub"
) -> DataFrame:
    """Return all breeding partners of the named species, with their ``shared_group_ids``."""
    species = materialize(
        species_with_groups(open_catalogue(spark, folder)).drop("egg_groups")
    )
    memberships = derive(species, egg_group_id="explode(egg_group_ids)")
    partners = memberships.toDF(
        "partner_id", "partner_name", "partner_groups", "egg_group_id"
    )
    target_memberships = materialize(memberships.filter(col("name") == name))
    pairs = derive(
        lookup(partners, target_memberships, ["egg_group_id"], "inner"),
        shared_group_ids="array_intersect(egg_group_ids, partner_groups)",
    )
    # A pair appears once per shared group; keeping the first deduplicates without a shuffle.
    unique_pairs = pairs.filter(
        "partner_id != species_id AND egg_group_id = shared_group_ids[0]"
    )
    return unique_pairs.selectExpr(
        "species_id", "partner_id", "partner_name", "shared_group_ids"
    )


def breeding_partner_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each species' ``group_count`` and ``partner_count`` (others sharing any group)."""
    species = materialize(_get_egg_group_sets(open_catalogue(spark, folder)))
    return lookup(species, overlap_counts(species), ["groups"]).selectExpr(
        "species_id",
        "size(groups) AS group_count",
        "coalesce(overlap - 1, 0) AS partner_count",
    )


def breeding_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each species' breeding network: its connected component via shared egg groups.

    ``network_id`` is the component's lowest species id. Only the small egg group graph is iterated.
    """
    species = materialize(
        derive(
            _get_egg_group_sets(open_catalogue(spark, folder)), home="get(groups, 0)"
        )
    )
    edges = species.selectExpr("home", "explode(groups)")
    networks = connected_components(edges).toDF("home", "network")
    group_stats = aggregate(
        species, ["home"], "min(species_id) AS lowest", "count(*) AS members"
    )
    network_stats = group_stats.join(networks, "home").selectExpr(
        "home",
        "min(lowest) OVER (PARTITION BY network) AS network_id",
        "sum(members) OVER (PARTITION BY network) AS network_size",
    )
    return lookup(species, materialize(network_stats), ["home"]).selectExpr(
        "species_id",
        "coalesce(network_id, species_id) AS network_id",
        "coalesce(network_size, 1) AS network_size",
    )


def move_breeding_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum breeding steps for each move that a species can only inherit in a game.

    ``step_count`` is 1 if a partner learns the move directly, plus one per intermediate species,
    and null if there is no path. The search runs on the egg group graph: it starts from the groups
    of direct learners, and each inheriting species connects its own groups to one another.
    """
    catalogue = open_catalogue(spark, folder)
    learned_moves = games_by_species_move(
        catalogue, by_itself=f"learn_method != '{INHERITED}'"
    )
    species_moves = materialize(
        lookup(
            learned_moves, _get_egg_group_sets(catalogue), ["species_id"], "inner"
        ).selectExpr(
            "species_id",
            "groups",
            "move_id",
            "block",
            "by_itself",
            "games & ~by_itself AS as_heir",
        )
    )
    inherited_only = unpack(
        species_moves.filter("as_heir != 0"), "as_heir", "version_group_id"
    )
    join_keys = ["version_group_id", "move_id"]
    joined = adaptive_skew_join(
        inherited_only, _propagate_moves(species_moves).hint("merge"), join_keys, "left"
    )
    return joined.selectExpr(
        *join_keys, "species_id", f"{min_steps_to('groups', 'reached')} AS step_count"
    )


def _propagate_moves(species_moves: DataFrame) -> DataFrame:
    """Return the groups ``reached`` at each breeding step, per game and move with inheritors."""
    memberships = derive(species_moves, target="explode(groups)")
    seed_edges = derive(memberships, games="by_itself")
    transfer_edges = derive(memberships, games="as_heir", origin="explode(groups)")
    edges = aggregate(
        union_all([seed_edges, transfer_edges]).filter("games != 0"),
        ["move_id", "block", "origin", "target"],
        "bit_or(games) AS games",
    )
    # A move has at most one edge per pair of groups, regardless of how many species learn it.
    graphs = aggregate(
        spread(edges, "move_id", "block"),
        ["move_id", "block"],
        "collect_list(struct(origin, target, games)) AS edges",
        "bit_or(IF(origin IS NULL, 0, games)) AS with_heirs",
    )
    graphs_by_game = derive(
        unpack(graphs, "with_heirs", "version_group_id"),
        edges=f"filter(edges, edge -> {bitset_contains('edge.games', 'version_group_id')})",
    )
    return graphs_by_game.selectExpr(
        "version_group_id", "move_id", f"{reachable_nodes_by_step('edges')} AS reached"
    )


def _get_egg_group_sets(catalogue: Catalogue) -> DataFrame:
    return species_with_groups(catalogue).selectExpr(
        "species_id", "egg_group_ids AS groups"
    )
