"""Rankings and summaries of base stat totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.operators.joins import filter_known_ids, lookup
from bestiary.operators.relational import derive
from bestiary.plans.catalogue import open_catalogue
from bestiary.plans.overview import stat_sheets, pivot_form_types


def top_forms_per_type(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the top forms of each type by base stat total, breaking ties by lowest form id.

    Each task keeps only its local top N per type before the shuffle, even for skewed types.
    """
    catalogue = open_catalogue(spark, folder)
    forms = catalogue.read("forms", "species_id", form_id="id", name="identifier")
    totals = stat_sheets(catalogue).filter("base_stat_total IS NOT NULL")
    enriched = forms.join(totals, "form_id").join(
        pivot_form_types(catalogue), "form_id"
    )
    form_types = filter_known_ids(
        enriched, "species_id", catalogue.ids("species")
    ).selectExpr(
        "*",
        "stack(2, type1_id, type1, nullif(type2_id, type1_id), type2) AS (type_id, type_name)",
    )
    ranked = derive(
        form_types.filter("type_id IS NOT NULL"),
        position="row_number() OVER (PARTITION BY type_id ORDER BY base_stat_total DESC, form_id)",
    )
    return ranked.filter(f"position <= {count:d}").selectExpr(
        "type_id", "position", "type_name", "form_id", "name", "base_stat_total"
    )


def stat_summary_by_generation_and_type(spark: SparkSession, folder: str) -> DataFrame:
    """Cube form counts and stat totals by generation and primary type.

    ``grouped_by`` is ``both``, ``generation``, ``type`` or ``all``. It distinguishes the nulls in
    subtotal and grand total rows from those of forms that have no generation or type.
    """
    catalogue = open_catalogue(spark, folder)
    primary_types = catalogue.pivot("form_types", {1: "type_id"}, type_id="{}")
    species = catalogue.read(
        "species", "generation_id", "is_legendary", species_id="id"
    )
    forms = (
        catalogue.read("forms", "species_id", form_id="id")
        .join(primary_types, "form_id", "left")
        .join(stat_sheets(catalogue), "form_id", "left")
    )
    metrics = {
        "form_count": "count(*)",
        "legendary_count": "count_if(is_legendary)",
        "min_total": "min(base_stat_total)",
        "max_total": "max(base_stat_total)",
        "mean_total": "avg(base_stat_total)",
    }
    cube = lookup(forms, species, ["species_id"], "inner").cube(
        "generation_id", "type_id"
    )
    summary = cube.agg(
        F.expr(
            "array('both', 'generation', 'type', 'all')[int(grouping_id())] AS grouped_by"
        ),
        *(F.expr(f"{expr} AS {name}") for name, expr in metrics.items()),
    )
    return summary.selectExpr("grouped_by", "generation_id", "type_id", *metrics)
