"""Reports on the moves that forms learn.

To mitigate skew, every report reduces the learnsets before grouping by form or move alone, so hot
keys (forms with many moves, or very common moves) are distributed across many tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or

from bestiary.operators.bitsets import bitset_agg, block_index, unpack
from bestiary.operators.joins import flag_known_ids, hashed_lookup, join_list, lookup
from bestiary.operators.numbering import with_position
from bestiary.operators.relational import aggregate, derive
from bestiary.operators.shares import range_partition
from bestiary.operators.sizes import fits_broadcast
from bestiary.plans.catalogue import Catalogue, open_catalogue
from bestiary.reports.types import NEUTRAL_PERCENT
from bestiary.storage.scratch import materialize

FORM_GAME_KEY = ("form_id", "version_group_id")
DAMAGING_MOVE_FILTER = "damage_class IN ('physical', 'special')"


def games_by_move(catalogue: Catalogue, **conditions: str) -> DataFrame:
    """Return a bitset of the ``games`` in which each ``form_id`` learns each ``move_id``.

    A form keeps most of its moves between games, so the result is much smaller than the learnsets.
    Each of the ``conditions`` on ``learn_method`` adds a bitset column for the matching entries.
    """
    filters = {"games": "true", **conditions}
    return catalogue.summarise(
        "learnsets",
        ["form_id", "move_id", block_index("version_group_id")],
        *(
            f"{bitset_agg('version_group_id', where)} AS {name}"
            for name, where in filters.items()
        ),
    )


def games_by_species_move(catalogue: Catalogue, **conditions: str) -> DataFrame:
    """Merge the ``games_by_move`` bitsets across the forms of each ``species_id``."""
    form_species = catalogue.read("forms", "species_id", form_id="id").filter(
        "species_id IS NOT NULL"
    )
    return aggregate(
        lookup(
            games_by_move(catalogue, **conditions), form_species, ["form_id"], "inner"
        ),
        ["species_id", "move_id", "block"],
        *(f"bit_or({name}) AS {name}" for name in ("games", *conditions)),
    )


def form_moves_in_game(
    spark: SparkSession, folder: str, form_id: int = 1, version_group_id: int = 25
) -> DataFrame:
    """Return the moves that one form learns in one game, numbered by method, level and move."""
    catalogue = open_catalogue(spark, folder).narrowed(
        learnsets=f"form_id = {form_id:d} AND version_group_id = {version_group_id:d}"
    )
    detail_columns = ("name", "damage_class", "power", "pp")
    moves = catalogue.read("moves", *detail_columns, move_id="id")
    # Materialize the entries so Spark knows they are small and avoids shuffling the moves.
    entries = lookup(
        materialize(catalogue.read("learnsets")), moves, ["move_id"], "inner"
    )
    return with_position(entries, "learn_method", "level", "move_id").selectExpr(
        "int(position) AS position", "move_id", *detail_columns, "learn_method", "level"
    )


def strongest_move_per_form(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most powerful damaging move per form and game, with all its learn methods.

    Ties on power are broken by the lowest move id.
    """
    catalogue = open_catalogue(spark, folder)
    moves = catalogue.read(
        "moves", "power", "damage_class", move_id="id", move_identifier="identifier"
    )
    damaging_moves = moves.filter(f"{DAMAGING_MOVE_FILTER} AND power IS NOT NULL")
    # Pack power and the id tiebreaker into one number so Spark can aggregate without sorting.
    move_scores = damaging_moves.selectExpr(
        "move_id", f"power * {2**64} - move_id AS strength"
    )
    learnsets = catalogue.lines("learnsets", *FORM_GAME_KEY, "move_id", "learn_method")
    # Pre-aggregate games into bitsets, so one lookup covers all games of a form, move and method.
    game_bitsets = aggregate(
        range_partition(learnsets, "form_id", "move_id"),
        ["form_id", "move_id", "learn_method", block_index("version_group_id")],
        f"{bitset_agg('version_group_id')} AS games",
    )
    candidates = hashed_lookup(game_bitsets, move_scores, ["move_id"], "inner")
    if not fits_broadcast(move_scores):
        # The shuffle join puts all rows of a common move in one task, giving it too many groups.
        candidates = range_partition(candidates, "form_id", "move_id")
    # The best move overall is also the best move for each of its learn methods.
    by_method = aggregate(
        unpack(candidates, "games", "version_group_id"),
        [*FORM_GAME_KEY, "learn_method"],
        "max_by(move_id, strength) AS best",
        "max(strength) AS strength",
    )
    by_game = aggregate(
        by_method.repartition(*FORM_GAME_KEY),
        FORM_GAME_KEY,
        "max_by(best, strength) AS move_id",
        "collect_list(struct(learn_method, best)) AS methods",
    )
    matching_methods = "filter(methods, method -> method.best = move_id)"
    return hashed_lookup(by_game, damaging_moves, ["move_id"], "inner").selectExpr(
        *FORM_GAME_KEY,
        "move_id",
        "move_identifier",
        "power",
        f"sort_array({matching_methods}.learn_method) AS learn_methods",
    )


def learnset_type_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count ``damaging_moves``, their ``attack_types`` and ``covered_types`` per form and game.

    A type is covered if one of those attack types deals more than neutral damage to it.
    """
    catalogue = open_catalogue(spark, folder)
    damaging_moves = catalogue.read(
        "moves", "type_id", "damage_class", move_id="id"
    ).filter(DAMAGING_MOVE_FILTER)
    with_types = lookup(games_by_move(catalogue), damaging_moves, ["move_id"])
    with_coverage = join_list(
        with_types, _type_coverage_bitsets(catalogue), ["type_id"], "left"
    )
    # The join fans a move out to one row per type block, so count it only in its own type's block.
    by_block = aggregate(
        unpack(with_coverage, "games", "version_group_id"),
        [*FORM_GAME_KEY, "coalesce(type_block, 0)"],
        "count_if(damage_class IS NOT NULL AND (itself IS NULL OR itself != 0)) AS moves",
        "bit_or(coalesce(itself, 0)) AS attacking",
        "bit_or(coalesce(covers, 0)) AS covered",
    )
    return aggregate(
        by_block,
        FORM_GAME_KEY,
        "sum(moves) AS damaging_moves",
        "sum(bit_count(attacking)) AS attack_types",
        "sum(bit_count(covered)) AS covered_types",
    )


def learnset_changes_between_games(spark: SparkSession, folder: str) -> DataFrame:
    """Count the moves each form ``gained``, ``lost`` and ``kept`` since its previous game.

    A move is kept if the game in which the form last learnt it is the form's previous game. Moves
    are therefore counted by that earlier game, which avoids a self-join of the learnsets.
    """
    histories = open_catalogue(spark, folder).summarise(
        "learnsets",
        ["form_id", "move_id"],
        "sort_array(collect_set(version_group_id)) AS games",
    )
    exploded = histories.selectExpr(
        "form_id", "games", "posexplode(games) AS (i, version_group_id)"
    )
    by_last_learnt = aggregate(
        derive(exploded, last_learnt="get(games, i - 1)"),
        [*FORM_GAME_KEY, "last_learnt"],
        "count(*) AS moves",
    )
    by_game = aggregate(
        by_last_learnt.repartition("form_id"),
        FORM_GAME_KEY,
        "sum(moves) AS moves",
        "max(last_learnt) AS latest_origin",
        "max_by(moves, last_learnt) AS from_latest",
    )
    game_window = "OVER (PARTITION BY form_id ORDER BY version_group_id)"
    with_previous = derive(
        by_game,
        previous_version_group_id=f"lag(version_group_id) {game_window}",
        previous_moves=f"lag(moves) {game_window}",
        kept=f"IF(latest_origin = lag(version_group_id) {game_window}, from_latest, 0)",
    )
    return with_previous.filter("previous_version_group_id IS NOT NULL").selectExpr(
        *FORM_GAME_KEY,
        "previous_version_group_id",
        "moves - kept AS gained",
        "previous_moves - kept AS lost",
        "kept",
    )


def move_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return each move's entry, form, species and game counts, and the first game it appears in.

    ``lowest_level`` ignores level 0, which means that no level applies.
    """
    catalogue = open_catalogue(spark, folder)
    by_form = aggregate(
        catalogue.read("learnsets"),
        ["form_id", "move_id", block_index("version_group_id")],
        "count(*) AS entries",
        f"{bitset_agg('version_group_id')} AS games",
        "min(version_group_id) AS game",
        "min(IF(level > 0, level, NULL)) AS level",
    )
    forms = catalogue.read("forms", "species_id", form_id="id")
    form_species = flag_known_ids(
        forms, "species_id", catalogue.ids("species"), "known"
    )
    # Grouping sets compute both counts in one scan: each group is keyed by game block or by form.
    game_keys = ["block"]
    form_keys = ["form_id", "species_id", "known"]
    grouped = lookup(by_form, form_species, ["form_id"]).groupingSets(
        [["move_id", *game_keys], ["move_id", *form_keys]],
        "move_id",
        *game_keys,
        *form_keys,
    )
    agg_funcs = {"entries": F.sum, "games": bit_or, "game": F.min, "level": F.min}
    totals = aggregate(
        grouped.agg(*(func(name).alias(name) for name, func in agg_funcs.items())),
        ["move_id"],
        "sum(entries) FILTER (WHERE form_id IS NULL) AS entry_count",
        "sum(bit_count(games)) FILTER (WHERE form_id IS NULL) AS game_count",
        "count(form_id) AS form_count",
        "count(DISTINCT IF(known, species_id, NULL)) AS species_count",
        "min(game) AS first_game",
        "min(level) AS lowest_level",
    )
    summary = catalogue.read("moves", "identifier", move_id="id").join(
        totals, "move_id", "left"
    )
    count_columns = ("entry_count", "form_count", "species_count", "game_count")
    return summary.selectExpr(
        "move_id",
        "identifier",
        *(f"coalesce({column}, 0) AS {column}" for column in count_columns),
        "first_game",
        "lowest_level",
    )


def _type_coverage_bitsets(catalogue: Catalogue) -> DataFrame:
    """Build bitsets of ``itself`` and the types it ``covers`` per ``type_id`` and ``type_block``."""
    super_effective = catalogue.read("type_efficacy").filter(
        f"damage_factor > {NEUTRAL_PERCENT}"
    )
    self_pairs = catalogue.ids("types").selectExpr(
        "id AS type_id", "id AS other", "false AS hit"
    )
    coverage = aggregate(
        self_pairs.union(
            super_effective.selectExpr("damage_type_id", "target_type_id", "true")
        ),
        ["type_id", block_index("other")],
        f"{bitset_agg('other', where='NOT hit')} AS itself",
        f"{bitset_agg('other', where='hit')} AS covers",
    )
    return coverage.withColumnRenamed("block", "type_block")
