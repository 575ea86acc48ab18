"""Reconciliation must not buffer an entire file split or all of a form's rows in one task."""

from bestiary.audits.learnsets import learnset_load_reconciliation
from tests.support.compare import assert_matches_reference_sql
from tests.support.plans import find_shuffles


def test_rows_are_shuffled_once_before_aggregation(spark, dirty):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    result_df = learnset_load_reconciliation(session, dirty)
    assert find_shuffles(result_df, "form_id") == [("hash", "Project")]
    assert_matches_reference_sql(result_df, learnset_load_reconciliation, dirty)
