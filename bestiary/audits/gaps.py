"""Find what the catalogue lacks."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.functions.scalars import STATS, count_non_null
from bestiary.operators.joins import flag_known_ids, join_list
from bestiary.operators.relational import aggregate, union_all
from bestiary.plans.catalogue import DraftCatalogue
from bestiary.plans.conversion import get_first_patch_values
from bestiary.plans.overview import get_primary_types, stat_sheets
from bestiary.plans.tables import SPECIES
from bestiary.sources.raw import RawSources


def catalogue_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Report incomplete forms and the data missing from each.

    ``missing_stats`` counts missing base stats. The ``no_`` flags mark forms with no known species,
    primary type, abilities, moves, front sprite or English genus.
    """
    sources = RawSources(spark, source)
    catalogue = DraftCatalogue(sources)
    abilities_df = catalogue.read("form_abilities", "form_id", id="ability_id")
    checks = {
        "stats": (stat_sheets(catalogue), count_non_null(STATS.values())),
        "types": (get_primary_types(catalogue), 1),
        "abilities": (join_list(abilities_df, catalogue.ids("abilities"), ["id"]), 1),
        "moves": (catalogue.lines("learnsets", "form_id"), 1),
        "pictures": (catalogue.picture_sizes().filter("variant = 'front'"), 1),
    }
    # Union the inputs and aggregate once to avoid a separate join for each check.
    check_dfs = [
        df.selectExpr("form_id", f"{expr} AS {name}")
        for name, (df, expr) in checks.items()
    ]
    counts_df = aggregate(
        union_all(check_dfs), ["form_id"], *(f"max({c}) AS {c}" for c in checks)
    )
    with_genus_df = get_first_patch_values(SPECIES.column("genus"), sources).selectExpr(
        "id"
    )
    forms_df = catalogue.read("forms", "species_id", form_id="id").join(
        counts_df, "form_id", "left"
    )
    forms_df = flag_known_ids(
        forms_df, "species_id", catalogue.ids("species"), "has_species"
    )
    gaps_df = flag_known_ids(
        forms_df, "species_id", with_genus_df, "has_genus"
    ).selectExpr(
        "form_id",
        "NOT has_species AS no_species",
        f"int({len(STATS)} - coalesce(stats, 0)) AS missing_stats",
        "types IS NULL AS no_type",
        "abilities IS NULL AS no_ability",
        "moves IS NULL AS no_moves",
        "pictures IS NULL AS no_sprite",
        "NOT has_genus AS no_genus",
    )
    flag_columns = [name for name in gaps_df.columns if name.startswith("no_")]
    return gaps_df.filter(" OR ".join(["missing_stats > 0", *flag_columns]))
