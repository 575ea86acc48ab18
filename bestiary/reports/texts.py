"""Reports on species descriptions (flavor text)."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.operators.joins import lookup
from bestiary.operators.relational import aggregate, derive
from bestiary.plans.catalogue import open_catalogue


def species_flavor_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct description of a species with the ``versions`` that use it.

    ``entry_no`` orders a species' descriptions by their earliest version. There is at most one per
    game version, even if the source contains duplicates.
    """
    catalogue = open_catalogue(spark, folder)
    entries = aggregate(
        catalogue.read("flavor_texts"),
        ["species_id", "flavor_text"],
        "sort_array(collect_list(version_id)) AS versions",
    )
    numbered = derive(
        entries,
        entry_no="row_number() OVER (PARTITION BY species_id ORDER BY versions[0])",
    )
    species_names = catalogue.read("species", species_id="id", name="identifier")
    return lookup(numbered, species_names, ["species_id"], "inner").selectExpr(
        "species_id", "entry_no", "name", "flavor_text", "versions"
    )
