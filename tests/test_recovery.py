"""Test the recovery loop and that only validated versions are served."""

import pytest
from placelink.plans.loading import retire_superseded
from placelink.queries.runs import log_unify_run
from tests.support import day, run_sql, create_tagged_stores_df


@pytest.fixture
def stores(spark):
    """Return an exact match, a pair marked for deletion and a true match split by a cell boundary."""
    gi_rows = [
        (1, "Fournil", 48.8566, 2.3522),
        (2, "TO DELETE", 45.764, 4.8357),
        (3, "Meridien", 45.1, -0.0001),
    ]
    th_rows = [
        (11, "Fournil", 48.8566, 2.3522),
        (12, "TO DELETE", 45.764, 4.8357),
        (13, "Meridien", 45.1, 0.0001),
    ]
    return create_tagged_stores_df(spark, gi_rows, th_rows)


def test_build_appends_one_complete_row_to_existing_run_log(spark, made_up_folder):
    [entry] = log_unify_run(spark, str(made_up_folder)).toArrow().to_pylist()
    assert entry.pop("error_message") is None and None not in entry.values()
    assert (entry["model_name"], entry["schema_name"], entry["status"]) == (
        "stores_unified",
        "staging",
        "SUCCESS",
    )
    assert entry["rows_affected"] == len(
        run_sql("FROM ${unify_stores}", made_up_folder)
    )
    elapsed = entry["run_completed_at"].replace(tzinfo=None) - entry["run_started_at"]
    assert entry["execution_duration_seconds"] == pytest.approx(
        elapsed.total_seconds(), abs=1
    )
