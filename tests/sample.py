"""Small synthetic test tables in which nearly every row is an edge case.

Series 1 is small enough to verify by hand. Series 2 adds string, numeric and timestamp edge cases.
"""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from polewright.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
COMPOSED = "\u00c9clair"
DECOMPOSED = "E\u0301clair"
SPECIAL_CHARS_NAME = ' a "quoted", name\r\n'


def at(hours=0.0):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def laps(session, *rows, received=1, first_seq=1):
    """Build sequentially numbered lap rows from (driver, team, milliseconds), with end times four minutes apart."""
    return [
        (*session, seq, *row, False, None, at(index / 15), at(received))
        for index, (seq, row) in enumerate(enumerate(rows, first_seq))
    ]


def make_results(session, *rows, received=1, first_seq=1):
    """Build sequentially numbered result rows from (driver, team, position)."""
    return [
        (*session, seq, *row, at(received)) for seq, row in enumerate(rows, first_seq)
    ]


def payload(lap_rows=(), result_rows=(), **extra_fields):
    return json.dumps(
        {
            "laps": [dict(zip(("Driver", "Team", "LapTime"), row)) for row in lap_rows],
            "results": [
                dict(zip(("Abbreviation", "TeamName", "Position"), row))
                for row in result_rows
            ],
            **extra_fields,
        }
    )


def config(config_id, **overrides):
    defaults = {
        "config_id": config_id,
        "target_season": 2025,
        "target_round": 24,
        "history_seasons": [2022, 2023, 2024],
        "use_fp1": True,
        "use_fp2": True,
        "use_fp3": True,
        "model_type": "xgboost",
        "model_params": {"n_estimators": 2, "max_depth": 2},
        "metrics": ["mae", "spearman"],
        "predictions_file": "out/predictions.csv",
        "metrics_file": "out/metrics.csv",
    }
    return tuple((defaults | overrides).values())


SCHEDULE = [
    (*event, None, None, None)
    for event in [
        *((1, season, 1) for season in range(2020, 2025)),
        (1, 2024, 0),
        (1, 2024, 2),
        (1, 2025, 24),
        (2, 2022, 5),
        (2, 2024, 1),
        (2, 2024, 1),
        (2, 2024, 7),
        (2, 2025, 3),
    ]
]

LOADED_SESSIONS = [
    *((1, season, 1, "Q") for season in range(2020, 2025)),
    (1, 2023, 1, "FP1"),
    (1, 2024, 1, "FP1"),
    (1, 2024, 1, "FP2"),
    (1, 2024, 2, "FP1"),
    (1, 2025, 24, "Q"),
    (1, 2025, 24, "FP1"),
    (2, 2022, 5, "Q"),
    (2, 2023, 9, "Q"),
    (2, 2024, 1, "Q"),
    (2, 2024, 1, "Q"),
    (2, 2024, 1, "FP2"),
    (2, 2024, 1, "FP3"),
    (2, 2024, 1, "WARMUP"),
    (2, 2024, 7, "Q"),
    (2, 2025, 3, "Q"),
    (2, 2025, 24, "Q"),
]
FAILED_LOADS = [
    ((1, 2023, 1, "FP2"), 1, "timed out"),
    ((1, 2023, 1, "FP2"), 1, None),
    ((1, 2024, 2, "Q"), 5, "latest\nwith a trace"),
    ((1, 2024, 2, "Q"), 2, "earlier"),
    ((2, 2024, 1, "Q"), 9, "after a success"),
    ((3, 2019, 1, "Q"), 1, "a series without a schedule"),
]
LOADS = [
    *(
        (load_id, *session, True, at(), None)
        for load_id, session in enumerate(LOADED_SESSIONS)
    ),
    *(
        (load_id, *session, False, at(hours), error)
        for load_id, (session, hours, error) in enumerate(FAILED_LOADS, 100)
    ),
]

LAPS = [
    *laps(
        (1, 2023, 1, "Q"),
        ("AAA", "Red", 90000),
        ("AAA", "Red", 89500),
        ("BBB", "Blue", 90250),
        ("CCC", "Blue", None),
    ),
    *laps(
        (1, 2023, 1, "FP1"),
        ("RES", "Red", 91000),
        ("AAA", "Red", 91500),
        ("BBB", "Blue", 92000),
    ),
    *laps((1, 2023, 1, "FP2"), ("AAA", "Red", 60000)),
    *laps(
        (1, 2024, 1, "Q"),
        ("BBB", "Blue", 88000),
        ("AAA", "Red", 88500),
        ("AAA", "Blue", None),
        ("DDD", None, 89000),
        ("DDD", "Red", 88750),
        ("EEE", "Blue", 90000),
        ("GGG", "Red", 91000),
    ),
    *laps((1, 2024, 1, "FP1"), ("AAA", "Red", 90000), ("BBB", "Blue", None)),
    *laps((1, 2024, 1, "FP2"), ("AAA", "Red", 89500), ("BBB", "Blue", 89000)),
    *laps((1, 2024, 2, "Q"), ("AAA", "Red", 70000)),
    *laps((1, 2024, 2, "FP1"), ("AAA", "Red", 70000)),
    *laps(
        (1, 2025, 24, "Q"),
        ("AAA", "Red", 87000),
        ("NEW", "Green", 87250),
        ("BBB", "Blue", 87500),
        ("DDD", None, 88000),
    ),
    *laps((1, 2025, 24, "FP1"), ("AAA", "Red", 95000), ("BBB", "Blue", 90000)),
    *laps(
        (2, 2022, 5, "Q"),
        ("", "", 0),
        ("AAA", "", 0),
        ("aaa", COMPOSED, 70000),
        first_seq=-2,
    ),
    *laps((2, 2023, 9, "Q"), ("AAA", COMPOSED, 71000)),
    *laps(
        (2, 2024, 1, "Q"),
        ("AAA", COMPOSED, 72000),
        ("AAA ", DECOMPOSED, 72000),
        first_seq=63,
    )
    * 2,
    *laps(
        (2, 2024, 1, "Q"),
        ("AAA", COMPOSED, 71999),
        (SPECIAL_CHARS_NAME, COMPOSED, 73000),
        first_seq=2**40,
    ),
    *laps(
        (2, 2024, 1, "Q"),
        ("AAA ", None, None),
        (None, COMPOSED, 60000),
        ("LTE", "", 75000),
        received=30,
    ),
    *laps(
        (2, 2024, 1, "FP2"),
        ("AAA", COMPOSED, 74000),
        (SPECIAL_CHARS_NAME, COMPOSED, 74500),
    ),
    *laps((2, 2024, 1, "FP2"), (None, None, 73000), first_seq=9, received=24),
    *laps((2, 2024, 1, "FP1"), ("OUT", COMPOSED, 74000)),
    *laps((2, 2024, 1, "WARMUP"), ("AAA", COMPOSED, 10)),
    *laps(
        (2, 2025, 3, "Q"),
        ("AAA", DECOMPOSED, None),
        ("", "", 69000),
        ("NOR", "Red", 69500),
    ),
    *laps(
        (2, 2025, 24, "Q"), ("aaa", COMPOSED, 68000), (SPECIAL_CHARS_NAME, "Red", 68000)
    ),
    (2, 2025, 9, "Q", 1, "AAA", "Red", 66000, True, "no end time", None, at(40)),
    (
        2,
        2025,
        9,
        "Q",
        2,
        "AAA",
        "Red",
        67000,
        None,
        "stamped in the future",
        at(9000),
        at(0.5),
    ),
]

RESULTS = [
    *make_results((1, 2020, 1, "Q"), ("AAA", "Red", 4.0)),
    *make_results((1, 2021, 1, "Q"), ("AAA", "Red", 3.0)),
    *make_results((1, 2022, 1, "Q"), ("AAA", "Red", 2.0)),
    *make_results(
        (1, 2023, 1, "Q"),
        ("AAA", "Red", 1.0),
        ("BBB", "Blue", 2.0),
        ("CCC", "Blue", 3.0),
    ),
    *make_results(
        (1, 2024, 1, "Q"),
        ("BBB", "Blue", 1.0),
        ("AAA", "Red", 2.0),
        ("DDD", None, 3.0),
        ("FFF", "Red", 4.0),
        ("EEE", "Blue", None),
        ("AAA", "Red", 6.0),
    ),
    *make_results((1, 2024, 2, "Q"), ("AAA", "Red", 20.0)),
    *make_results(
        (1, 2025, 24, "Q"),
        ("AAA", "Red", 1.0),
        ("NEW", "Green", 2.0),
        ("BBB", "Blue", 3.0),
        ("DDD", None, 4.0),
    ),
    *make_results(
        (2, 2022, 5, "Q"),
        ("", "", -0.9),
        ("AAA", " ", -1.5),
        ("aaa", COMPOSED, 2.7),
        (None, "Gone", 9.0),
    ),
    *make_results(
        (2, 2023, 9, "Q"),
        ("AAA", COMPOSED, 1.0),
        ("BIG", None, 2147483647.9),
        ("OVR", None, 2147483648.0),
    ),
    *make_results(
        (2, 2024, 1, "Q"),
        ("AAA", None, NAN),
        ("AAA", COMPOSED, 5.0),
        ("AAA ", COMPOSED, 2.0),
    )
    * 2,
    *make_results(
        (2, 2024, 1, "Q"),
        (SPECIAL_CHARS_NAME, COMPOSED, INF),
        (SPECIAL_CHARS_NAME, COMPOSED, 3.0),
        first_seq=4,
    ),
    *make_results(
        (2, 2024, 1, "Q"),
        ("LTE", "", 4.0),
        ("AAA", COMPOSED, 1.0),
        first_seq=6,
        received=50,
    ),
    *make_results(
        (2, 2024, 1, "FP2"), ("AAA", COMPOSED, 1.0), ("AAA ", COMPOSED, -INF)
    ),
    *make_results((2, 2025, 3, "Q"), ("AAA", DECOMPOSED, 2.0), ("", "", 1.0)),
    *make_results(
        (2, 2025, 24, "Q"),
        ("aaa", COMPOSED, 1.0),
        (SPECIAL_CHARS_NAME, "Red", 1.0),
        ("NAN", "Red", NAN),
    ),
]

# Valid feed payloads mixed with deliberately malformed ones.
_VALID_PAYLOAD = payload([("AAA", "Red", "1:10.000")], [("AAA", "Red", "7")])
_EDGE_CASE_PAYLOAD = payload(
    [
        ("\u00e9\U0001f3c1", None, "100:59.999"),
        ("AAA",),
        *(
            ("AAA", "", text)
            for text in (
                "NaT",
                "1:29,500",
                "1:79.500",
                "1:29.500\n",
                "\u0661:29.500",
                ":29.500",
            )
        ),
    ],
    [("AAA", "Red", text) for text in ("NC", "007", "1234567890", "3.0", " 3", None)],
    notice="ignored",
)
FEED = [
    (9, 1, 2024, 2, "Q", at(2), _VALID_PAYLOAD),
    (9, 1, 2024, 2, "Q", at(2), _VALID_PAYLOAD),
    (3, 1, 2024, 2, "Q", at(3), payload([("BBB", "Blue", "1:00.000")])),
    (12, 1, 2024, 2, "Q", at(2), payload()),
    (4, 1, 2024, 2, "Q", at(1), _VALID_PAYLOAD[:-1]),
    (5, 1, 2024, 1, "Q", at(1), _VALID_PAYLOAD),
    (6, 1, None, 1, "Q", at(1), _VALID_PAYLOAD),
    (7, 2, 2024, 7, "FP1", at(4), _EDGE_CASE_PAYLOAD),
    (8, 2, 2024, 7, "FP2", at(500), payload()),
    (
        10,
        2,
        2024,
        7,
        "FP3",
        at(5),
        '{"laps": [1, null, {"driver": "x", "Team": "Red"}], "results": [[]]}',
    ),
    (11, 2, 2024, 7, None, at(5), None),
    *(
        (index, 2, 2022, 5, "FP1", at(index), raw_payload)
        for index, raw_payload in enumerate(
            [
                None,
                "",
                "null",
                "<html>busy</html>",
                '{"laps": null, "results": []}',
                '{"Laps": [], "results": []}',
                '{"laps": {}, "results": []}',
                '{"laps": "[]", "results": []}',
                "{'laps': [], 'results': []}",
                '{"laps": [], "results": [], "notice": "cut of',
                '{"laps": [{"Driver": "\\x"}], "results": []}',
                f"[{_VALID_PAYLOAD}]",
                f"{_VALID_PAYLOAD} trailing",
                f"{_VALID_PAYLOAD}]}}",
                f"{_VALID_PAYLOAD},{_VALID_PAYLOAD}",
                '{"laps":[],"results":[]},{}]} <html>502</html>',
                '{"laps":[],"results":[]},{}],"x":[1',
                '{}],"body":[{},{"laps":[],"results":[]}',
            ],
            20,
        )
    ),
]

AMENDMENTS = [
    (5, 1, 2024, 1, "Q", 1, "BBB", "Red", 8.0, False, at(3)),
    (5, 1, 2024, 1, "Q", 1, "BBB", "Red", 8.0, False, at(3)),
    (9, 1, 2024, 1, "Q", 1, "BBB", "Stale", 9.0, False, at(2)),
    (1, 1, 2024, 1, "Q", 2, None, None, None, True, at(4)),
    (2, 1, 2024, 1, "Q", 2, "AAA", "Red", 1.0, False, at(1)),
    (3, 1, 2023, 1, "Q", 3, None, None, None, True, at(6)),
    (4, 1, 2023, 1, "Q", 3, "CCC", None, NAN, False, at(6)),
    (6, 1, 2023, 1, "Q", 40, "INS", "Fresh", 4.5, False, at(1)),
    (7, 1, 2023, 1, "Q", 41, "NOP", "Never", 5.0, True, at(1)),
    (8, 2, 2022, 5, "Q", 4, None, None, None, True, at(1)),
    (10, 1, 2024, 2, "Q", 1, "AAA", "Blue", 1.0, False, at(1)),
    (11, 4, 2019, 3, "FP1", 1, "ZZZ", "Red", 1.0, False, at(1)),
]

FORECASTS = [
    (*event, forecaster, driver, predicted_position, at())
    for event, forecaster, predictions in [
        (
            (1, 2025, 24),
            "desk",
            {"AAA": 1.5, "NEW": 2.5, "BBB": 2.5, "DDD": 3.0, "OUT": 1.0},
        ),
        ((1, 2025, 24), "desk", {"AAA": 1.5}),
        ((1, 2025, 24), "desk ", {"AAA": 4.0, "NEW": 3.0, "BBB": 2.0, "DDD": 1.0}),
        ((1, 2025, 24), "", {"AAA": 2.0, "NEW": 2.0, "BBB": 2.0, "DDD": 2.0}),
        (
            (1, 2025, 24),
            SPECIAL_CHARS_NAME,
            {"AAA": 3.0, "NEW": NAN, "BBB": None, "DDD": INF},
        ),
        ((1, 2024, 1), "desk", {"AAA": 0.0, "BBB": -0.0, "EEE": 3.0, "DDD": 0.1 + 0.2}),
        ((1, 2024, 2), "desk", {"AAA": -1e-300}),
        ((2, 2022, 5), "\U0001f3c1", {"": 1.0, "AAA": 1.0, "aaa": 1e6}),
        ((2, 2025, 24), "\uff21", {"aaa": 1.0, SPECIAL_CHARS_NAME: 2.0}),
        ((2, 2025, 24), "\U0001f3c1", {"aaa": 1.0}),
        ((2, 2025, 11), "early", {"AAA": 1.0}),
    ]
    for driver, predicted_position in predictions.items()
]

RENAMES = [
    ("Red", "Crimson", 2021),
    ("Crimson", "Scarlet", 2022),
    ("Scarlet", "Red", None),
    (COMPOSED, "Scarlet", 2023),
    (COMPOSED, "Scarlet", 2023),
    ("Solo", "Solo", 2020),
    ("Blue", None, 2024),
    (None, "Orphan", 2024),
    ("\U0001f3c1", "\uff21", 2024),
]

CONFIGS = [
    config(1),
    config(
        2,
        history_seasons=[2024, None, 2024, 2025],
        use_fp1=None,
        use_fp2=False,
        metrics=["spearman", "x"],
    ),
    config(
        3,
        target_season=2023,
        target_round=1,
        history_seasons=[2024],
        metrics=None,
        model_params=None,
    ),
    config(4, target_round=None, metrics=["MAE", None]),
    config(5, history_seasons=None, model_type=None),
    config(6, model_type="forest"),
    config(7, history_seasons=[2020, 2021]),
    config(8, target_season=2024, target_round=7),
]

TABLES = {
    "event_schedule": SCHEDULE,
    "session_loads": LOADS,
    "laps": LAPS,
    "session_results": RESULTS,
    "session_feed": FEED,
    "result_amendments": AMENDMENTS,
    "forecasts": FORECASTS,
    "team_renames": RENAMES,
    "run_configs": CONFIGS,
}


def make_arrow_table(name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder, **overrides):
    """Write one Parquet directory per table under ``folder``, using the sample rows unless overridden."""
    for name, rows in (TABLES | overrides).items():
        add_file(folder, name, rows)
    return str(folder)


def add_file(folder, name, rows):
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(name, rows), table_dir / "_draft")
    (table_dir / "_draft").rename(part_file)
