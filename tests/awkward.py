"""Edge-case copy of the sample tables: a hot key, NaNs, degenerate columns and adversarial strings.

All added values, including the malformed JSON lines, are synthetic test data.
"""

from __future__ import annotations

import json
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "businesses",
    "business_lines",
    "business_features",
    "model_scores",
    "scenarios",
    "encoder_slots",
    "tree_nodes",
    "unit_weights",
    "background_rows",
)

SPECIAL_CHARS_CITY = 'O\'Hara \\ "${env:HOME}" `x`'
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

_EDGE_CASE_RECORDS = [
    {
        "city": "Straße",
        "state": f"{WIDE_SPACE}xv\x1f",
        "stars": " 4. ",
        "review_count": "1e2",
    },
    {
        "city": "Straße",
        "state": "",
        "stars": "5d",
        "review_count": "1e999",
        "is_open": ".5",
    },
    {
        "city": "STRASSE",
        "state": None,
        "stars": "NaN",
        "latitude": f"+33.1{NO_BREAK_SPACE}",
    },
    {
        "city": "unknown",
        "categories": f" ,Tea & Toast,,{WIDE_SPACE}Eateries ,Eateries, ",
    },
    {
        "city": SPECIAL_CHARS_CITY,
        "categories": ", ".join(["Tea/Toast", "It's ${x}"] * 400),
    },
    {
        "attributes": '{"BikeParking":" YES ","GoodForKids":1.0,"x":{"OutdoorSeating":true},"":0}'
    },
    {"attributes": '{"BikeParking":"True"} and more', "hours": '{"Monday":"9:0-17:0"'},
    {
        "hours": '{"Sunday":null,"a":"+9:0 - 17:75","b":"50:0-1:0","c":"0:0-99999999999999999999:0"}'
    },
    {"attributes": "{'BikeParking': 'True'}", "hours": '[{"Monday":"9:0-17:0"}]'},
    {
        "attributes": '{"BikeParking":"no","BikeParking":true}',
        "hours": '{"x":"1:0-2:0","x":"y"}',
    },
]

_EDGE_CASE_LINES = [
    '{"business_id":"two-objects"}{"business_id":"in-one-line"}',
    '{"business_id":"with-a-tail"} tail',
    '[{"business_id":"in-a-list"}]',
    '{\n  "business_id": "on-three-lines", "stars": "4.5"\r\n}',
    '{"business_id":"broken\nin a string"}',
    '{"business_id":17,"city":true,"state":"qr","stars":[5],"hours":{},"attributes":""}',
    json.dumps(
        {"business_id": "text-not-object", "hours": json.dumps({"Monday": "9:0-17:0"})}
    ),
    '{"business_id":"repeats","hours":{"Monday":"x","Monday":"1:0-2:0"},"attributes":7}',
    "{}",
    WIDE_SPACE,
    None,
]


def _add_business_edge_cases(rows: list[dict]) -> None:
    for row in rows[::3]:
        row["city"] = "Hot  Springs"
    rows += [
        rows[1] | overrides | {"business_id": f"odd-{n}"}
        for n, overrides in enumerate(_EDGE_CASE_RECORDS)
    ]


def _add_business_line_edge_cases(rows: list[dict]) -> None:
    hot_key_lines = [
        json.dumps({"business_id": "hot", "state": f"s{n % 4}", "stars": n % 6})
        for n in range(100)
    ]
    rows += [
        rows[n * 7 % len(rows)] | {"line_id": 10**6 + n, "line": line}
        for n, line in enumerate([*hot_key_lines, *_EDGE_CASE_LINES])
    ]
    rows += rows[-20:]


def _add_business_feature_edge_cases(rows: list[dict]) -> None:
    for n, row in enumerate(rows):
        row["attr_goodforkids"] = None if n % 2 else math.nan
        row["attr_bikeparking"] = 0.1 if n % 5 else None
        if n % 3 == 0:
            row["city"], row["state"] = SPECIAL_CHARS_CITY, "XV"
        if n % 17 == 0:
            row["review_count"] = row["latitude"] = math.nan
        if n % 97 == 1:
            row["city"], row["state"] = "", ""


def _add_model_score_edge_cases(rows: list[dict]) -> None:
    valid_row = next(row for row in rows if row["business_id"] and row["p"] is not None)
    rows += [valid_row | {"score_id": 10**6 + n, "p": n % 11 / 10} for n in range(300)]
    rows += [valid_row | {"score_id": 10**7, "p": math.nan, "logit": math.nan}] * 2
    rows += [valid_row | {"score_id": 10**7 + 1, "model": ' a, "b"\n', "logit": 800.0}]
    rows += [valid_row | {"score_id": 10**7 + 2, "model": "", "logit": -800.0}]


def _add_scenario_edge_cases(rows: list[dict]) -> None:
    edge_cases = [
        {"state": "", "city": "", "model": " rf", "is_open": 0.5, "weekend_open": -1.5},
        {
            "state": "nowhere",
            "city": SPECIAL_CHARS_CITY,
            "review_count": math.inf,
            "model": None,
        },
        {
            "state": None,
            "city": None,
            "num_days_open": -math.inf,
            "avg_open_hours": math.nan,
        },
        {
            "state": "XV",
            "city": SPECIAL_CHARS_CITY,
            "attr_goodforkids": math.nan,
            "is_open": math.inf,
        },
    ]
    rows += [
        rows[0] | overrides | {"scenario_id": 10**6 + n}
        for n, overrides in enumerate(edge_cases)
    ]


_TABLE_MUTATORS = {
    "businesses": _add_business_edge_cases,
    "business_lines": _add_business_line_edge_cases,
    "business_features": _add_business_feature_edge_cases,
    "model_scores": _add_model_score_edge_cases,
    "scenarios": _add_scenario_edge_cases,
}


def write_edge_case_dataset(source_dir: str, target_dir: Path) -> str:
    """Write the tables with edge cases added, and the unchanged model tables, to ``target_dir``."""
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name in _TABLE_MUTATORS:
            _TABLE_MUTATORS[name](rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
