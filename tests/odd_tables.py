"""Small input tables of edge-case rows. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from shelfcast.schemas import SCHEMAS
from shelfcast.sources.tables import table_path
from tests.helpers import make_arrow_table, day

NOON = datetime(2018, 1, 2, 12, tzinfo=UTC)
HUGE_ID = 9_000_000_000_000_001
HEADER = "date,store,item,sales"


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all tables to ``data_dir`` and return its path. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Return edge-case rows for every table, keyed by table name."""
    return {
        "daily_sales": _make_sales_history(),
        "sales_feed": _make_sales_feed(),
        "sales_files": [
            (i - 3, "same name/ø.csv", NOON - timedelta(days=i % 3), text)
            for i, text in FILES
        ],
        "forecast_log": _make_forecast_log(),
        "forecast_requests": _make_forecast_requests(),
        "run_reports": [
            (i, *report[:2], NOON, *report[2:]) for i, report in enumerate(REPORTS)
        ],
        "model_trees": [(i, *tree) for i, tree in enumerate(TREES)],
        "store_list": [(1, "Nørd"), (10, None)],
        "item_list": [(50, None)],
    }


def _make_sales_history() -> list[tuple]:
    rng = random.Random(1)

    def make_series(
        store: int, item: int, start: str, length: int, sales=None, missing=()
    ) -> list[tuple]:
        offsets = [offset for offset in range(length) if offset not in missing]
        return [
            (
                day(start, k),
                store,
                item,
                rng.randrange(9) + k % 7 if sales is None else sales,
            )
            for k in offsets
        ]

    rows = [
        *make_series(1, 1, "2014-06-01", 1000, missing=(5, 6, 400, 950)),
        *make_series(10, 1, "2015-01-01", 800, sales=7),
        *make_series(2, 1, "2015-01-01", 900, missing=range(720, 790)),
        *make_series(2, 10, "2016-01-01", 400, sales=0),
        *make_series(3, HUGE_ID, "2016-11-01", 230),
        *make_series(4, 1, "2021-06-01", 214),
        *make_series(5, 1, "2013-03-31", 1),
        *make_series(6, 2, "2013-02-27", 28),
        *make_series(7, 2, "2013-02-28", 27),
    ]
    duplicate_key_rows = [
        (day("2015-01-05"), 1, 1, rng.randrange(3)) for _ in range(len(rows) // 2)
    ]
    restated_rows = [
        (day("2015-01-02"), 1, 1, 2_000_000),
        (day("2014-06-01"), 1, 1, 0),
        (day("2015-01-02"), 1, 1, -1),
    ]
    invalid_rows = [
        (None, 1, 1, 1),
        (day("2014-06-06"), 1, 1, None),
        (day("2012-01-01"), 8, 8, -5),
    ]
    invalid_rows += [
        (day("2015-01-01"), store, item, 1)
        for store, item in ((None, 1), (1, None), (0, 1), (1, -1))
    ]
    rows = [
        ((i - 900) * 7**17, *row, NOON)
        for i, row in enumerate(
            rows + duplicate_key_rows + restated_rows + invalid_rows
        )
    ]
    rng.shuffle(rows)
    return rows


def _make_sales_feed() -> list[tuple]:
    messages = [
        (day("2014-06-06"), 1, 1, 4),
        (day("2014-06-01", 400), 1, 1, 4),
        (day("2017-02-01"), 2, 1, 9),
        (day("2015-06-01"), 10, 1, 7),
        (day("2016-01-10"), 2, 10, 3),
        (day("2016-01-10"), 2, 10, 0),
        (day("2018-01-01"), 1, 1, 5),
        (day("2018-01-01"), 1, 1, 6),
        (day("2018-01-01"), 1, 1, -6),
        (day("2018-01-01"), 1, 99, 1),
        (day("2018-01-05"), 1, 99, 1),
        (None, 1, 1, 1),
        (day("2018-01-01"), None, 1, 1),
        (day("2018-01-01"), 1, 0, None),
    ]
    rows = [
        (i - 2, *message, NOON + timedelta(hours=4 * i))
        for i, message in enumerate(messages)
    ]
    return rows[::-1] + rows[5:12]


def _make_forecast_log() -> list[tuple]:
    rows = [
        (model, day(cutoff), day(cutoff, step), store, item, step / 3 - len(model) % 4)
        for model in ("light", "deep", "Light", "", ' odd,"name"\nhere ')
        for cutoff in ("2014-11-20", "2015-01-01", "2016-10-01")
        for step in (-1, 0, 1, 4, 10, 27, 28)
        for store, item in ((1, 1), (2, 10), (9, 9))
    ]
    key = (day("2016-10-01"), day("2016-10-01"), 2, 10)
    rows += [
        ("light", *key, value)
        for value in (0.0, float("nan"), float("inf"), float("-inf"), None)
    ]
    rows += [
        (model, key[0], key[1], 10, 1, value)
        for model, value in (("light", 6.0), ("deep", 8.0))
    ]
    rows += [
        ("zeros", *key, 0.0),
        (None, *key, 1.0),
        ("deep", None, *key[1:], 1.0),
        ("deep", *key[:2], -1, 0, 1.0),
    ]
    return [(i, *row) for i, row in enumerate(rows)]


def _make_forecast_requests() -> list[tuple]:
    rows = [
        (day("2018-01-01", k), store, 1)
        for k in (-1, 0, 0, 6, 27, 28)
        for store in (1, 4, 5, 77)
    ]
    rows += [
        (None, 1, 1),
        (day("2018-01-01"), None, 1),
        (day("2018-01-01"), 1, None),
        (day("2018-01-01"), 0, -1),
    ]
    return [(i, *row) for i, row in enumerate(rows)]


_BAD_LINES = [
    "2017-01-01,1,1",
    "2017-01-01,1,1,1,",
    HEADER,
    " ",
    ",,,",
    "2017-02-30,1,1,3.7",
    "2017-1-1,1e1,0x1,3.",
    "01/02/2017,１２,1,1234567890123456789",
    "2017-01-01 00:00,1,1,\t5",
    '2017-01-01,1,1,"1,000"',
    '2017-01-01,1,1,"say ""1"""',
    "2017-01-01,0,1,1",
    "2017-01-01,11,1,1",
    "2017-01-01,1,51,1",
    "2017-01-01,1,1,-1",
    "2017-01-01,1,1,1\r2017-01-02",
    '2017-01-01,1,1,"12',
]
FILES = list(
    enumerate(
        [
            None,
            "",
            "\ufeff\r\n\n",
            HEADER,
            "2017-01-01,1,1,1\n2017-01-02,1,1,1\n",
            f"{HEADER},promo,sales,\n2017-01-01,1,1,1,0,1,\n",
            "date,date,item,sales\n2017-01-01,1,1,1\n",
            "Date, store,item,sales\n2017-01-01,1,1,1\n",
            "date;store;item;sales\n2017-01-01;1;1;1\n",
            f"{HEADER}\n2017-01-01,1,1,1\n2017-01-01,1,1,2\n2017-01-01,1,1,2",
            f"\ufeff\r\n{HEADER}\r\n\r\n2017-01-01,1,1,3\r\n2016-02-29,10,50,999999999999999999\r",
            '\ufeff"sales","item","store","date"\n"4"," 1","1","2017-01-01"\n 12.00 , +02 , 3 , 2017-01-03 \n',
            "\n".join([HEADER, "2017-01-01,1,1,-0", *_BAD_LINES]),
        ]
    )
)

_FOLD_CSV = ",cutoff,mae,rmse,mae_naive7\n0,2015-01-01,1.5,2,3\n1,2015-04-01,inf,,NaN\n2,2015-01-01,1e0,n/a,-4\n"
REPORTS = [
    (1, "light", "cutoff,mae\n2015-01-01,99\n", '{"mae": 99}'),
    (
        1,
        "light",
        _FOLD_CSV,
        '{"mae": 1,\n "b": NaN, "mae": 2.5e0, "c": "3", "d": true, "e": {"mae": 4}, "f": null}',
    ),
    (
        1,
        "deep",
        "mae,x,cutoff\r\n2,a,2015-01-01\r\n3,b,2015-04-01\r\n4,c,2015-02-30\r\n5",
        '{"c": 7, "z": 1}',
    ),
    (1, "Light", _FOLD_CSV, '{"é.x y": -Infinity, "": 12345678901234567890}'),
    (2, "light", None, '{"mae": 1e999, "rmse": 0.5}'),
    (2, "deep", "0,2015-01-01,1\n1,2015-04-01,2\n", '{"mae": 1, "rmse": 2'),
    (3, "light", "", '{"mae": 1} and more'),
    (4, "light", "cutoff,mae\n", "[1, 2]"),
    (5, "light", "mae,cutoff\n1,2015-01-01\n", None),
    (6, "light", None, ""),
    (7, "light", None, "{'mae': 1}"),
    (8, "light", None, '{"mae": 1}, {"mae": 2}'),
]

TREES = [
    ("daily_log", [], [1.0]),
    (
        "daily_log",
        [("lag_1", 7.0), ("store_2", 0.5), ("item_404", -1.0)],
        [0.1 * k for k in range(8)],
    ),
    (
        "daily_log",
        [("sales", -1.0), ("LAG_1", -1.0), None, (None, 0.0), ("dow", None)],
        [0.25, 9.0],
    ),
    ("daily_log", [("is_weekend", 0.0), ("is_holiday", 0.0)], [0.5, None]),
    ("daily_log", [("dow", 3.0)], []),
    (
        "ahead_log",
        [("lag_1", 6.5), ("past_mean_7", 5.01), ("dow", 4.0)],
        [1.0 + 0.2 * k for k in range(8)],
    ),
    (
        "ahead_log",
        [("lag_28", 7.0), ("past_mean_28", 6.01), ("dom", 15.0), ("month", 3.0)],
        [0.1, -0.2, 0.3, 0.0, 0.2],
    ),
    (
        "ahead_log",
        [("roll_mean_7", -1.0), ("lag_7", 3.0), ("lag_14", 8.0)],
        [0.01 * k for k in range(8)],
    ),
]
