"""Check jobs against their DuckDB reference queries on typical, edge-case and empty tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from cardsieve.catalog import discover_jobs
from cardsieve.operators import joins, metrics, quantiles
from tests.support import assert_same_rows, run_sql

# A job's reference query, if any, is defined under the uppercased job name in the sibling ``_sql`` module.
REFERENCE_QUERIES = {
    name: statement
    for name, job in discover_jobs().items()
    if find_spec(f"{job.__module__}_sql")
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


@pytest.mark.parametrize("folder", ["medium", "awkward", "empty"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_query(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        discover_jobs()[name](spark, data_dir).toArrow(),
        run_sql(data_dir, REFERENCE_QUERIES[name]),
    )


@pytest.mark.parametrize("session", ["spark", "rigid"])
@pytest.mark.parametrize(
    "name",
    [
        "describe_columns_by_class",
        "merchant_amount_outliers",
        "duplicate_rows",
        "first_duplicate_rows",
        "train_test_leak_check",
        "cheapest_threshold",
    ],
)
def test_large_table_code_paths_match_reference_query(
    request, awkward, monkeypatch, name, session
):
    monkeypatch.setattr(joins, "BROADCAST_VALUES", 0)
    monkeypatch.setattr(joins, "PROBE_SHARE", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 6)
    monkeypatch.setattr(metrics, "BAND_SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(quantiles, "SORTABLE_VALUES", 10)
    result_df = discover_jobs()[name](request.getfixturevalue(session), awkward)
    assert_same_rows(result_df.toArrow(), run_sql(awkward, REFERENCE_QUERIES[name]))
