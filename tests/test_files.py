"""Tests for CSV ingestion and for writing and reading tables and reports."""

import csv
import io
import json
import os
import random
from types import SimpleNamespace

import pytest
from shelfcast.sources.lines import lines_of_files, scan_lines
from shelfcast.sources.reports import parse_saved_metrics
from shelfcast.sources.sinks import write_csv, write_json
from shelfcast.sources.storage import WORK_FOLDER_SETTING, new_work_path
from shelfcast.sources.tables import read_table
from tests.helpers import day, make_df, collect_sorted_rows, read_output_text


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in box"
    folder.mkdir()
    return folder


def test_line_numbers_are_stable_after_cache_eviction(spark, configure, inbox):
    configure("spark.sql.files.maxPartitionBytes", 200)
    (inbox / "numbers.csv").write_text(
        "\n".join(str(line_no) for line_no in range(1, 400))
    )
    with lines_of_files(scan_lines(spark.read, str(inbox)), ["sales"]) as lines:
        for _ in range(2):
            assert collect_sorted_rows(lines, "line_no", "line") == [
                (line_no, str(line_no)) for line_no in range(1, 400)
            ]
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
            configure("spark.sql.files.maxPartitionBytes", 300)


def test_csv_round_trip_preserves_special_strings_and_double_precision(spark, tmp_path):
    rows = [(None, None), ("", 0.1 + 0.2), (' a,"b"\\\nc ', 1e-300)]
    assert (
        collect_sorted_rows(
            write_csv(
                make_df(spark, "text string, x double", rows),
                str(tmp_path),
                multi_line=True,
            )
        )
        == rows
    )


@pytest.mark.parametrize(
    ("text", "members"),
    [
        (
            '{"mae":1,"n":{"x":1,"x":2},"rmse":2}',
            [("mae", 1), ("n", None), ("rmse", 2)],
        ),
        (
            '{"a":"1","b\\"":-2.5e1,"c":true,"d":NaN,"e":[3]}',
            [("a", None), ('b"', -25), *zip("cde", [None] * 3)],
        ),
        ('{"a":1},{"b":2}]', []),
        ('{"a":1},{}]', []),
        ('{"a":1},{"b":2}', []),
        ("[1]", []),
    ],
)
def test_parse_saved_metrics_requires_single_json_object(spark, text, members):
    report = make_df(
        spark,
        "experiment bigint, model string, metrics_json string",
        [(1, "light", text)],
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            parse_saved_metrics(report), "position", "metric", "value"
        )
    ] == members


def test_write_json_preserves_null_fields(spark, tmp_path):
    write_json(
        make_df(spark, "mae double, mae_std double", [(1.5, None)]), str(tmp_path)
    )
    assert json.loads(read_output_text(tmp_path)) == {"mae": 1.5, "mae_std": None}


def test_write_csv_does_not_overwrite_unrelated_paths(spark, inbox):
    (inbox / "notes.txt").write_text("keep")
    for path in (inbox, inbox / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert (inbox / "notes.txt").read_text() == "keep"


def test_work_paths_are_unique_and_under_shared_folder(spark):
    first_path = new_work_path(spark, "x")
    second_path = new_work_path(spark, "x")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get(WORK_FOLDER_SETTING))


def test_work_path_requires_shared_folder_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=WORK_FOLDER_SETTING):
        new_work_path(cluster_session, "x")
