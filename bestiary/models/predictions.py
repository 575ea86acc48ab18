"""Train models on labelled rows to impute or validate a column in other rows.

Every fifth id is ``held_out``: its actual value is reported but excluded from training, so the
output can be used to evaluate the model. Set ``hold_out=False`` to train on all rows. Predictions
are null only when there is no usable training data.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from bestiary.functions.scalars import STATS, count_non_null, sum_non_null
from bestiary.operators.joins import lookup
from bestiary.operators.relational import aggregate, derive
from bestiary.plans.catalogue import Catalogue, open_catalogue
from bestiary.plans.overview import get_primary_types, stat_sheets
from bestiary.storage.scratch import materialize

HOLD_OUT_EVERY = 5

_FORM_NUMERIC_FEATURES = ("mean_stat", "effort", "height", "weight")
_SPECIES_NUMERIC_FEATURES = ("capture_rate", "base_happiness", "hatch_counter")
_SPECIES_BOOLEAN_FEATURES = {
    "gender_rate": "gender_rate < 0",
    "is_baby": "is_baby",
    "is_mythical": "is_mythical",
    "evolves_from_species_id": "evolves_from_species_id IS NOT NULL",
}


def impute_base_experience(
    spark: SparkSession, folder: str, hold_out: bool = True
) -> DataFrame:
    """Return each form's ``actual`` base experience and that ``predicted`` from stats and species.

    Uses ridge regression on a log scale, which fits in a single pass. Predictions are clipped to
    the range of the training labels.
    """
    catalogue = open_catalogue(spark, folder)
    feature_exprs = (*_feature_exprs(), "is_legendary", "effort = 2", "effort >= 3")
    forms = lookup(
        _read_forms_with_stats(catalogue), _read_species(catalogue), ["species_id"]
    )
    examples = _examples(
        forms,
        "form_id",
        "base_experience",
        _impute_with_indicators(feature_exprs),
        hold_out,
    )
    training = derive(_filter_training_rows(examples), label=_log_scale("actual"))

    min_label, max_label = training.selectExpr("min(label)", "max(label)").first()
    if min_label is None:
        return examples.selectExpr(
            "form_id", "held_out", "actual", "double(NULL) AS predicted"
        )
    model = LinearRegression(solver="normal", regParam=1e-3).fit(training)
    clipped_expr = f"least(greatest(prediction, {min_label!r}D), {max_label!r}D)"
    prediction_expr = f"sign({clipped_expr}) * expm1(abs({clipped_expr})) AS predicted"
    return model.transform(examples).selectExpr(
        "form_id", "held_out", "actual", prediction_expr
    )


def predict_legendary(
    spark: SparkSession, folder: str, hold_out: bool = True
) -> DataFrame:
    """Return each species' ``actual`` legendary flag and its predicted probability as ``score``.

    Uses logistic regression on species attributes and features averaged over the species' forms.
    """
    catalogue = open_catalogue(spark, folder)
    numeric_cols = (*_FORM_NUMERIC_FEATURES, "base_experience")
    form_means = aggregate(
        _read_forms_with_stats(catalogue),
        ["species_id"],
        *(f"avg({c}) AS {c}" for c in numeric_cols),
    )
    examples = _examples(
        _read_species(catalogue).join(form_means, "species_id", "left"),
        "species_id",
        "is_legendary",
        _impute_with_indicators((*_feature_exprs(), _log_scale("base_experience"))),
        hold_out,
    )
    training = derive(_filter_training_rows(examples), label="double(actual)")

    if not training.selectExpr("min(label) < max(label)").first()[0]:
        return examples.selectExpr(
            "species_id", "held_out", "actual", "double(NULL) AS score"
        )
    model = LogisticRegression(regParam=0.01, maxIter=15, tol=1e-3).fit(training)
    scored = model.transform(examples).withColumn(
        "chances", vector_to_array("probability")
    )
    return scored.selectExpr("species_id", "held_out", "actual", "chances[1] AS score")


def predict_type_from_moves(
    spark: SparkSession, folder: str, hold_out: bool = True
) -> DataFrame:
    """Return the actual and predicted primary type of each form that learns at least one move.

    Uses naive Bayes on each form's move counts by type. All forms contribute equally to training,
    regardless of how many moves they learn.
    """
    catalogue = open_catalogue(spark, folder)
    # Types are a small, fixed list, so it is safe to collect them to index the feature vector.
    type_ids = sorted(row.id for row in catalogue.ids("types").collect())
    form_moves = catalogue.summarise("learnsets", ["form_id", "move_id"])
    move_types = lookup(
        form_moves,
        catalogue.read("moves", "type_id", move_id="id"),
        ["move_id"],
        "inner",
    )
    count_exprs = [f"count_if(type_id = {type_id})" for type_id in type_ids] or ["0"]
    move_counts = aggregate(
        move_types,
        ["form_id"],
        f"array({', '.join(count_exprs)}) AS counts",
        "1 / count(*) AS weight",
    )
    forms = move_counts.join(get_primary_types(catalogue), "form_id", "left")
    examples = _examples(forms, "form_id", "type_id", "counts", hold_out, "weight")

    class_ids = (
        _filter_training_rows(examples)
        .selectExpr("sort_array(collect_set(actual))")
        .first()[0]
    )
    prediction_expr = "bigint(NULL)"
    if class_ids:
        classes_expr = f"array({', '.join(f'{type_id}L' for type_id in class_ids)})"
        training = derive(
            _filter_training_rows(examples),
            label=f"array_position({classes_expr}, actual) - 1",
        )
        examples = (
            NaiveBayes(smoothing=0.01, weightCol="weight")
            .fit(training)
            .transform(examples)
        )
        prediction_expr = f"{classes_expr}[int(prediction)]"
    return examples.selectExpr(
        "form_id",
        "held_out",
        "actual AS actual_type_id",
        f"{prediction_expr} AS predicted_type_id",
    )


def _read_species(catalogue: Catalogue) -> DataFrame:
    columns = (*_SPECIES_NUMERIC_FEATURES, *_SPECIES_BOOLEAN_FEATURES, "is_legendary")
    return catalogue.read("species", *columns, species_id="id")


def _read_forms_with_stats(catalogue: Catalogue) -> DataFrame:
    # Use the mean because it is much less sensitive to a missing stat than the total.
    stats = stat_sheets(catalogue).selectExpr(
        "form_id",
        f"try_divide(base_stat_total, {count_non_null(STATS.values())}) AS mean_stat",
        f"{sum_non_null(f'ev_{stat}' for stat in STATS.values())} AS effort",
    )
    numeric_cols = ("height", "weight", "base_experience")
    forms = catalogue.read("forms", "species_id", *numeric_cols, form_id="id")
    return forms.join(stats, "form_id", "left")


def _feature_exprs() -> list[str]:
    return [
        *map(_log_scale, (*_FORM_NUMERIC_FEATURES, *_SPECIES_NUMERIC_FEATURES)),
        *_SPECIES_BOOLEAN_FEATURES.values(),
    ]


def _log_scale(size: str) -> str:
    """Build a signed log1p expression, valid for any number, so outliers do not dominate a fit."""
    return f"sign({size}) * log1p(abs(double({size})))"


def _impute_with_indicators(feature_exprs: Sequence[str]) -> str:
    """Build an array expression of zero-imputed features, each followed by a null indicator."""
    pairs = (
        f"coalesce(double({expr}), 0), double(({expr}) IS NULL)"
        for expr in feature_exprs
    )
    return f"array({', '.join(pairs)})"


def _examples(
    df: DataFrame,
    id_col: str,
    label_col: str,
    features_expr: str,
    hold_out: bool,
    *extra_cols: str,
) -> DataFrame:
    examples = df.selectExpr(
        id_col,
        f"{hold_out} AND {id_col} % {HOLD_OUT_EVERY} = 0 AS held_out",
        f"{label_col} AS actual",
        f"CAST({features_expr} AS array<double>) AS inputs",
        *extra_cols,
    )
    materialized = materialize(examples.sortWithinPartitions(id_col))
    return materialized.withColumn("features", array_to_vector("inputs"))


def _filter_training_rows(examples: DataFrame) -> DataFrame:
    return examples.filter("NOT held_out AND actual IS NOT NULL")
