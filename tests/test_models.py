"""Approximate aggregates and ML models: error bounds, holdout metrics and edge cases."""

import shutil
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pytest

from bestiary.audits.profiles import (
    approx_heavy_keys,
    approx_learnset_cardinalities,
    approx_stat_percentiles,
)
from bestiary.concurrency import map_concurrently
from bestiary.models.predictions import (
    impute_base_experience,
    predict_legendary,
    predict_type_from_moves,
)
from bestiary.models.similarity import nearest_forms_by_stats, stat_archetypes
from bestiary.models.suggestions import suggest_missing_moves
from tests.support.clean import form, species
from tests.support.compare import query_rows
from tests.support.tables import rows_of

SHEETS = """
    SELECT form_id, [stats[1], stats[2], stats[3], stats[4], stats[5], stats[6]]
    FROM stat_sheets WHERE filled = 6 AND form_id IN (SELECT id FROM first_forms) ORDER BY 1"""


def altered_copy(source_dir, target_dir, table, column, sql_expr):
    """Copy the source directory, replacing one column of one table with a SQL expression."""
    shutil.copytree(
        source_dir, target_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    target_dir.chmod(0o700)
    relation = duckdb.read_parquet(str(Path(source_dir, f"{table}.parquet")))
    relation.project(f"* REPLACE ({sql_expr} AS {column})").write_parquet(
        str(target_dir / f"{table}.parquet")
    )
    return target_dir


def run_on_folders(spark, job, folders, *columns):
    return map_concurrently(
        spark, lambda folder: rows_of(job(spark, str(folder)), *columns), folders
    )


def test_approx_cardinalities_are_within_five_percent(spark, samples):
    folder = samples / "sf0.1"
    exact_counts = query_rows(
        folder,
        """SELECT version_group_id, count(*), count(DISTINCT form_id), count(DISTINCT move_id),
                  count(DISTINCT (form_id, move_id))
           FROM learnsets WHERE form_id + move_id + version_group_id IS NOT NULL
           GROUP BY ROLLUP (version_group_id) ORDER BY 1 NULLS FIRST""",
    )
    assert rows_of(approx_learnset_cardinalities(spark, str(folder))) == [
        (game, row_count, *(pytest.approx(n, rel=0.05, abs=2) for n in distinct_counts))
        for game, row_count, *distinct_counts in exact_counts
    ]


def test_approx_percentile_rank_error_is_within_one_percent(spark, samples):
    folder = samples / "sf0.1"
    groups = query_rows(
        folder,
        """SELECT type_id, stat_id, list(base_stat ORDER BY base_stat)
           FROM first_stats JOIN type_slots USING (form_id)
           WHERE slot = 1 AND stat_id BETWEEN 1 AND 6 AND base_stat IS NOT NULL
           GROUP BY ALL ORDER BY ALL""",
    )
    actual = rows_of(approx_stat_percentiles(spark, str(folder)))
    for row, (*key, values) in zip(actual, groups, strict=True):
        size = len(values)
        assert row[:3] == (*key, size)
        for estimate, quantile in zip(row[3:], (0.1, 0.5, 0.9, 0.99), strict=True):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == estimate
            ]
            assert min(abs(rank - quantile * size) for rank in ranks) <= size / 100 + 1


@pytest.mark.parametrize("share", [0.01, 0.04])
def test_approx_heavy_keys_includes_all_frequent_keys_and_no_rare_keys(
    spark, samples, dirty, share
):
    for folder in (samples / "sf0.1", dirty):
        [(total,)] = query_rows(folder, "SELECT count(*) FROM learnsets")
        unpivot_sql = "learnsets UNPIVOT (key FOR name IN (form_id, move_id))"
        key_counts = query_rows(
            folder, f"SELECT name, key, count(*) FROM {unpivot_sql} GROUP BY ALL"
        )
        exact_counts = {(name, key): row_count for name, key, row_count in key_counts}
        actual = {
            row[:2]: row[2:]
            for row in rows_of(approx_heavy_keys(spark, str(folder), share))
        }
        assert {
            key for key, row_count in exact_counts.items() if row_count >= share * total
        } <= set(actual)
        for key, counts in actual.items():
            assert exact_counts[key] >= 0.8 * share * total
            assert counts == (
                pytest.approx(exact_counts[key], abs=share * total / 10),
                total,
            )


def test_nearest_forms_match_brute_force(spark, samples):
    ids, stats = map(
        np.array, zip(*query_rows(samples / "sf0.01", SHEETS), strict=True)
    )
    expected_distances = np.sort(
        np.linalg.norm(stats[:, None] - stats, axis=2), axis=1
    )[:, 1:6]
    actual = rows_of(nearest_forms_by_stats(spark, str(samples / "sf0.01")))
    assert [row[:2] for row in actual] == [
        (form_id, position) for form_id in ids for position in range(1, 6)
    ]
    assert [row[3] for row in actual] == pytest.approx(expected_distances.ravel())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_archetypes_explain_most_variance(spark, samples, scale):
    form_stats = [
        (form_id, stats)
        for form_id, stats in query_rows(samples / scale, SHEETS)
        if sum(stats) > 0
    ]
    profiles = np.array([np.divide(stats, sum(stats)) for _, stats in form_stats])
    actual = rows_of(stat_archetypes(spark, str(samples / scale)))
    ids, archetypes, distances = map(np.array, zip(*actual, strict=True))
    assert list(ids) == [form_id for form_id, _ in form_stats]

    centroids = np.array([profiles[archetypes == n].mean(axis=0) for n in range(6)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(centroid_distances[range(len(ids)), archetypes])
    assert (distances**2).sum() <= 0.35 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert (centroid_distances.argmin(axis=1) == archetypes).mean() >= 0.95


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_experience_imputation_halves_mae_of_mean_baseline(spark, samples, scale):
    predictions = impute_base_experience(spark, str(samples / scale)).toPandas()
    assert np.isfinite(predictions.predicted).all()
    holdout = predictions[predictions.held_out].dropna()
    train_mean = predictions[~predictions.held_out].actual.mean()
    mae = (holdout.actual - holdout.predicted).abs().mean()
    assert mae <= (holdout.actual - train_mean).abs().mean() / 2


def test_legendary_classifier_meets_auc_threshold(spark, samples):
    predictions = predict_legendary(spark, str(samples / "sf0.1")).toPandas()
    assert predictions.score.between(0, 1).all()
    holdout = predictions[predictions.held_out].dropna()
    positive_scores, negative_scores = (
        holdout.score[holdout.actual == label].to_numpy() for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.85


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_type_classifier_meets_accuracy_threshold(spark, samples, scale):
    predictions = predict_type_from_moves(spark, str(samples / scale)).toPandas()
    assert set(predictions.predicted_type_id) <= set(
        predictions[~predictions.held_out].actual_type_id
    )
    holdout = predictions[predictions.held_out].dropna()
    assert (holdout.actual_type_id == holdout.predicted_type_id).mean() >= 0.6


def test_suggestions_beat_popularity_baseline(spark, samples, dirty):
    folders, hits = [samples / "sf0.01", dirty], []
    for folder, actual in zip(
        folders, run_on_folders(spark, suggest_missing_moves, folders), strict=True
    ):
        pairs = set(query_rows(folder, "SELECT form_id, move_id FROM entries"))
        holdout = {(f, m) for f, m in pairs if str(f)[-1] == str(m)[-1]}
        move_counts, moves_by_form = Counter(
            m for _, m in pairs - holdout
        ), defaultdict(set)
        for form_id, move_id in pairs - holdout:
            moves_by_form[form_id].add(move_id)
        ranking = sorted(
            move_counts, key=lambda move_id: (-move_counts[move_id], move_id)
        )
        popular_moves = {
            f: [m for m in ranking if m not in known][:10]
            for f, known in moves_by_form.items()
        }

        expected_ranks = [
            (f, n + 1)
            for f in sorted(popular_moves)
            for n in range(len(popular_moves[f]))
        ]
        assert [row[:2] for row in actual] == expected_ranks
        suggested = {
            (f, m)
            for f, _, m in actual
            if m in move_counts and m not in moves_by_form[f]
        }
        assert len(suggested) == len(actual)
        baseline = {(f, m) for f, moves in popular_moves.items() for m in moves}
        hits.append((len(suggested & holdout), len(baseline & holdout)))
    assert hits[0][0] > hits[0][1]


@pytest.mark.parametrize(
    ("job", "table", "column", "value"),
    [
        (impute_base_experience, "forms", "base_experience", "IF(id % 5 = 0, '1', {})"),
        (predict_legendary, "species", "is_legendary", "IF(id % 5 = 0, 1, {})"),
        (
            predict_type_from_moves,
            "memberships",
            "type_id",
            "IF(form_id % 5 = 0, 2, {})",
        ),
        (
            suggest_missing_moves,
            "learnsets",
            "move_id",
            "IF(form_id % 10 = {0} % 10, NULL, {0})",
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, samples, tmp_path, job, table, column, value
):
    source = samples / "sf0.001"
    altered_source = altered_copy(
        source, tmp_path / "altered", table, column, value.format(column)
    )

    def collect_predictions(folder):
        return [row[-1] for row in rows_of(job(spark, str(folder)))]

    before, after = map_concurrently(
        spark, collect_predictions, [source, altered_source]
    )
    assert before and None not in before
    assert after == pytest.approx(before, rel=1e-12)


@pytest.mark.parametrize(
    "job", [impute_base_experience, predict_legendary, predict_type_from_moves]
)
def test_predictions_are_null_only_without_training_rows(spark, raw, dirty, empty, job):
    untrainable_source = raw(
        species=[species(1), species(5, is_legendary=1)],
        forms=[form(1), form(5, base_experience="9")],
        form_types=[(5, 1, 1)],
    )
    minimal_source = raw(
        species=[species(1), species(2, is_legendary=1)],
        forms=[form(1, base_experience="0"), form(2)],
        form_types=[(1, 1, 1)],
    )
    untrained_rows, minimal_rows, dirty_rows, empty_rows = run_on_folders(
        spark, job, [untrainable_source, minimal_source, dirty, empty]
    )
    assert {row[-1] for row in untrained_rows} == {None}
    assert (
        minimal_rows
        and dirty_rows
        and all(np.isfinite(float(row[-1])) for row in minimal_rows + dirty_rows)
    )
    assert empty_rows == []


def test_trains_on_all_rows_when_holdout_is_disabled(spark, raw):
    source = raw(forms=[form(1), form(5, base_experience="9")])
    imputed_df = impute_base_experience(spark, source, hold_out=False)
    assert (
        rows_of(imputed_df, "held_out", "predicted") == [(False, pytest.approx(9))] * 2
    )


@pytest.mark.parametrize(
    "job",
    [
        approx_heavy_keys,
        approx_learnset_cardinalities,
        approx_stat_percentiles,
        nearest_forms_by_stats,
        stat_archetypes,
        suggest_missing_moves,
    ],
)
def test_jobs_handle_extreme_values_and_empty_sources(crowded_spark, dirty, empty, job):
    dirty_rows, empty_rows = run_on_folders(crowded_spark, job, [dirty, empty])
    assert dirty_rows and empty_rows == []
