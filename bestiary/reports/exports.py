"""Write parts of the catalogue for other systems. ``target`` must be a new folder."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.operators.bitsets import bitset_agg, block_index, bitset_contains, unpack
from bestiary.operators.joins import hashed_lookup, join_list, lookup
from bestiary.operators.numbering import number_runs, with_position
from bestiary.operators.relational import aggregate, derive
from bestiary.operators.shares import hash_partition
from bestiary.plans.catalogue import Catalogue, open_catalogue
from bestiary.plans.overview import pivot_form_types
from bestiary.reports.breeding import species_with_groups
from bestiary.reports.moves import FORM_GAME_KEY
from bestiary.storage.scratch import materialize, scratch_path

# A lesson is an aggregated learnset row: a form's move, method and level, with a bitset of games.
# Forms above this threshold are treated as skewed and paginated across tasks, not from one array.
MAX_LISTED_LESSONS = 5_000
_ENTRY_ORDER = ("learn_method", "level", "move_id")
_MOVE_DETAILS = ("name", "damage_class", "power", "pp")
_ENTRY = ("move_id", *_MOVE_DETAILS, "learn_method", "level")


def export_form_ids(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write all form ids as text, one per line, sorted ascending across files in name order.

    Return each ``line`` with its ``position``, as read back from the files.
    """
    target = target or scratch_path(spark, "form-ids")
    ids = open_catalogue(spark, folder).ids("forms")
    ids.orderBy("id").selectExpr("string(id)").write.text(target)
    lines = spark.read.text(target).selectExpr(
        "value AS line",
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS start",
        "monotonically_increasing_id() AS row",
    )
    return number_runs(lines, ["file", "start"], "row").select("position", "line")


def form_documents(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write one nested document per form, as Parquet or JSON, and return the written documents.

    Each document contains what the flat overview omits: types, abilities, egg groups, moves per
    game and the latest description. Arrays are ordered, and empty rather than null.
    """
    return _write_and_read_back(
        _build_documents(open_catalogue(spark, folder)), target, file_format
    )


def form_game_documents(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    file_format: str = "parquet",
    page_size: int = 200,
) -> DataFrame:
    """Write the paginated learnset of each form and game, and return the written pages.

    Entries are ordered by method, level and move, and only the last ``page_no`` may hold fewer than
    ``page_size``. Unlike ``form_documents``, row and task sizes stay bounded for skewed forms.
    """
    catalogue = open_catalogue(spark, folder)
    form_names = catalogue.read("forms", form_id="id", form_name="identifier")
    moves = catalogue.read("moves", *_MOVE_DETAILS, move_id="id")
    learnsets = materialize(
        aggregate(
            catalogue.gathered("learnsets", "form_id", "move_id"),
            ["form_id", *_ENTRY_ORDER, block_index("version_group_id")],
            f"{bitset_agg('version_group_id')} AS games",
        )
    )
    sizes = aggregate(learnsets, ["form_id"], "count(*) AS size")
    skewed_forms = materialize(
        sizes.filter(f"size > {MAX_LISTED_LESSONS}").select("form_id")
    )

    def filter_and_enrich(how: str) -> DataFrame:
        return hashed_lookup(
            lookup(learnsets, skewed_forms, ["form_id"], how), moves, ["move_id"]
        )

    pages = _paginate_by_slicing(filter_and_enrich("left_anti"), form_names, page_size)
    if not skewed_forms.isEmpty():
        pages = pages.unionByName(
            _paginate_by_position(filter_and_enrich("left_semi"), form_names, page_size)
        )
    return _write_and_read_back(pages, target, file_format)


def _paginate_by_slicing(
    learnsets: DataFrame, form_names: DataFrame, page_size: int
) -> DataFrame:
    """Sort each form's learnset once, then slice the pages for all its games from that array."""
    learnset_struct = f"struct({', '.join([*_ENTRY_ORDER, *_MOVE_DETAILS])}, games)"
    grouped = aggregate(
        hash_partition(learnsets, "form_id"),
        ["form_id", "block"],
        "bit_or(games) AS all_games",
        f"sort_array(collect_list({learnset_struct})) AS lessons",
    )
    # A shuffle hash join adds the names without reshuffling or sorting the aggregated side.
    with_names = grouped.join(form_names.hint("shuffle_hash"), "form_id", "left")
    game_entries = (
        f"filter(lessons, one -> {bitset_contains('one.games', 'version_group_id')})"
    )
    entry_struct = f"struct({', '.join(f'one.{name} AS {name}' for name in _ENTRY)})"
    games = derive(
        unpack(with_names, "all_games", "version_group_id"),
        entries=f"transform({game_entries}, one -> {entry_struct})",
    )
    last_page = f"int((size(entries) - 1) DIV {page_size:d}) + 1"
    return derive(games, page_no=f"explode(sequence(1, {last_page}))").selectExpr(
        *FORM_GAME_KEY,
        "page_no",
        "form_name",
        "bigint(size(entries)) AS entry_count",
        f"slice(entries, (page_no - 1) * {page_size:d} + 1, {page_size:d}) AS moves",
    )


def _paginate_by_position(
    learnsets: DataFrame, form_names: DataFrame, page_size: int
) -> DataFrame:
    """Paginate using distributed row numbering, so that no array exceeds the page size."""
    unpacked = unpack(learnsets, "games", "version_group_id").select(
        *FORM_GAME_KEY, *_ENTRY
    )
    entries = with_position(unpacked, *FORM_GAME_KEY, *_ENTRY_ORDER)
    offsets = aggregate(
        entries, FORM_GAME_KEY, "min(position) AS first", "count(*) AS entry_count"
    )
    paginated = derive(
        lookup(
            entries,
            materialize(lookup(offsets, form_names, ["form_id"])),
            FORM_GAME_KEY,
        ),
        page_no=f"int((position - first) DIV {page_size:d}) + 1",
        move=f"struct({', '.join(_ENTRY)})",
    )
    return aggregate(
        paginated,
        [*FORM_GAME_KEY, "page_no", "form_name", "entry_count"],
        "sort_array(collect_list(struct(position, move))).move AS moves",
    )


def _write_and_read_back(
    documents: DataFrame, target: str | None, file_format: str
) -> DataFrame:
    spark = documents.sparkSession
    path = target or scratch_path(spark, "documents")
    documents.write.format(file_format).save(path)
    return spark.read.format(file_format).schema(documents.schema).load(path)


def _build_documents(catalogue: Catalogue) -> DataFrame:
    forms = catalogue.read("forms", "species_id", form_id="id", name="identifier")
    documents = lookup(forms, _species_details(catalogue), ["species_id"])
    for arrays in (
        _type_lists(catalogue),
        _ability_lists(catalogue),
        _game_lists(catalogue),
    ):
        # Spark cannot estimate array sizes, so force a sort-merge join to prevent a broadcast.
        documents = documents.join(arrays.hint("merge"), "form_id", "left")
    array_columns = ("types", "abilities", "egg_groups", "games")
    return documents.selectExpr(
        "form_id",
        "name",
        *(f"coalesce({c}, array()) AS {c}" for c in array_columns),
        "flavor_text",
    )


def _species_details(catalogue: Catalogue) -> DataFrame:
    latest_texts = aggregate(
        catalogue.read("flavor_texts"),
        ["species_id"],
        "max_by(flavor_text, version_id) AS flavor_text",
    )
    species = species_with_groups(catalogue).selectExpr("species_id", "egg_groups")
    return species.join(latest_texts, "species_id", "left")


def _type_lists(catalogue: Catalogue) -> DataFrame:
    first, second = (f"IF(type{n}_id IS NULL, array(), array(type{n}))" for n in (1, 2))
    return pivot_form_types(catalogue).selectExpr(
        "form_id", f"concat({first}, {second}) AS types"
    )


def _ability_lists(catalogue: Catalogue) -> DataFrame:
    ability_names = catalogue.read("abilities", ability_id="id", name="identifier")
    return aggregate(
        join_list(catalogue.read("form_abilities"), ability_names, ["ability_id"]),
        ["form_id"],
        "sort_array(collect_list(struct(slot, name, is_hidden))) AS abilities",
    )


def _game_lists(catalogue: Catalogue) -> DataFrame:
    # Deduplicate moves across methods first, so a form's arrays are no larger than its document.
    games = aggregate(
        catalogue.lines("learnsets", "form_id", "version_group_id", "move_id"),
        ["form_id", "version_group_id"],
        "sort_array(collect_set(move_id)) AS move_ids",
    )
    return aggregate(
        games,
        ["form_id"],
        "sort_array(collect_list(struct(version_group_id, move_ids))) AS games",
    )
