"""Test that full-panel jobs, which shuffle compressed blocks instead of rows, match the row-based results."""

from datetime import UTC, datetime

import numpy as np
import pytest

from shelfcast.operators import blocks
from shelfcast.operators.blocks import SeriesBlocks
from shelfcast.operators.history import history_rows, with_history_features
from shelfcast.operators.panel import to_panel, to_stored_panel
from shelfcast.settings import PAST_ONLY, DEFAULT_FEATURE_SETTINGS
from tests.helpers import day, make_df, make_panel, collect_sorted_rows
from tests.odd_tables import HEADER, make_edge_case_rows, write_tables

N_SERIES, N_DAYS = 40, 1_500
N_ROWS = N_SERIES * N_DAYS


@pytest.fixture(scope="module")
def long_history(spark, tmp_path_factory):
    """Create a data directory with sales in date order and one restated record."""
    amounts = np.random.default_rng(1).integers(0, 50, N_ROWS).tolist()
    loaded_at = datetime(2018, 1, 1, tzinfo=UTC)
    sales = [
        (i, day("2013-01-01", i // N_SERIES), 1, 1 + i % N_SERIES, amount, loaded_at)
        for i, amount in enumerate(amounts)
    ]
    restated_row = (N_ROWS, *sales[0][1:4], 99, loaded_at)
    return write_tables(
        tmp_path_factory.mktemp("history"),
        make_edge_case_rows() | {"daily_sales": [*sales, restated_row]},
    )


@pytest.mark.parametrize("settings", [DEFAULT_FEATURE_SETTINGS, PAST_ONLY])
def test_array_features_match_window_features_exactly(spark, settings):
    rng = np.random.default_rng(5)
    series = {
        (1, 1): rng.integers(0, 90, 250),
        (1, 2**62): 2**63 - 1 - rng.integers(0, 9, 200),
        (2**62, 1): [3],
    }
    panel = make_panel(spark, series)
    assert collect_sorted_rows(
        history_rows(SeriesBlocks.of(panel), settings)
    ) == collect_sorted_rows(with_history_features(panel, settings))


def test_multi_stage_shuffle_colocates_series_and_preserves_session_config(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "ROWS_PER_BUCKET", 50)
    monkeypatch.setattr(blocks, "FAN_OUT", 2)
    rows = [
        (i * 7 % 401, day("2017-01-01", i % 5), 1 + i % 3, 1 + i % 7, i)
        for i in range(400)
    ]
    sales = make_df(
        spark, "row_id bigint, date date, store bigint, item bigint, sales bigint", rows
    )
    original_conf = spark.conf.getAll
    assert collect_sorted_rows(to_stored_panel(sales)) == collect_sorted_rows(
        to_panel(sales)
    )
    assert spark.conf.getAll == original_conf


@pytest.fixture
def small_files(configure, tmp_path):
    """Create a directory of 100 single-record CSV files and allow Spark to read them in fewer partitions than cores."""
    configure("spark.sql.files.minPartitionNum", 1)
    (tmp_path / "inbox").mkdir()
    for i in range(100):
        (tmp_path / "inbox" / f"{i}.csv").write_text(
            f"{HEADER}\n2017-01-01,1,{i + 1},5\n"
        )
    return f"{tmp_path}/inbox"
