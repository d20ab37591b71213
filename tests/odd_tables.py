"""Edge-case and empty variants of the input tables. All rows defined here are synthetic and deliberately malformed."""

from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import HEADER, OFFER, csv_line

BIG_ID = 2**62
NOON = datetime(2025, 2, 1, 12)

EDGE_CASE_FIELDS = [
    {name: None for name in OFFER if name != "laptop_id"},
    {name: "" for name, value in OFFER.items() if isinstance(value, str)},
    {"company": "acer", "type_name": "a.b`c", "op_sys": 'line\nbreak, "quoted"'},
    {"company": "\U0001f4bb", "type_name": "Ａ", "op_sys": "café"},
    {"company": "Ａ", "type_name": None, "op_sys": "café"},
    {"product": "carriage\rreturn and\r\nboth\n", "inches": nan, "price_euros": inf},
    {"product": '#"starts" \\ ends\\', "inches": -0.0, "price_euros": -inf},
    {"product": "  NA  ", "inches": 0.0, "price_euros": 0.1 + 0.2},
    {"product": "x" * 50_000, "inches": 1e-300, "price_euros": nan},
    {
        "screen_resolution": "1920x1080x3",
        "ram": " +08 GB",
        "weight": ".5kg",
        "memory": "1.TB  SSD",
    },
    {"screen_resolution": "1920", "ram": "1e1GB", "weight": "1dkg", "memory": "256GB"},
    {"screen_resolution": "x", "ram": "８GB", "weight": "1.5\nkg", "cpu": "GHz"},
    {"ram": f"{2**63 - 1}GB", "weight": "NaNkg", "memory": "9" * 306 + "TB SSD"},
    {"ram": f"{2**63}GB", "weight": "9" * 400 + "kg", "cpu": "Intel\t2.5GHz"},
    {
        "weight": "-0\U0001f4bb\U0001f4bb",
        "cpu": "2.5GHz",
        "gpu": " Nvidia",
        "ram": "1600",
    },
]

EDGE_CASE_LINES = [
    HEADER,
    "   ",
    "",
    csv_line(product='"a ""b"", c"'),
    csv_line(product='15" plain', company='"NA"', op_sys='""'),
    csv_line(product=' "space first'),
    csv_line(product='"closed"late'),
    csv_line(product='"never closed'),
    csv_line(product='"' + 'long "" ' * 10_000 + '"'),
    csv_line(product="back\\slash \x85 \xff \r"),
    csv_line(laptop_id='" +7 "', inches="15.", price_euros="NULL"),
    csv_line(laptop_id=2**63),
    csv_line(laptop_id="1.0"),
    csv_line(price_euros="1e3"),
    csv_line(price_euros="700\r"),
    csv_line() + ",",
    "," * 12,
]


def _make_prediction_row(
    run_id, actual, predicted, split_name="test", laptop_id=BIG_ID
):
    return {
        "run_id": run_id,
        "laptop_id": laptop_id,
        "split_name": split_name,
        "actual": actual,
        "predicted": predicted,
        "scored_at": NOON,
    }


def _make_node_row(model_id, tree, node, feature=None, threshold=None, leaf_value=None):
    return {
        "model_id": model_id,
        "tree": tree,
        "node": node,
        "feature": feature,
        "threshold": threshold,
        "leaf_value": leaf_value,
    }


_EDGE_CASE_LAYOUTS = [
    (-6, 1, f'Weight2,,"a,""b",{HEADER},ScreenWidth,Ram,ram,NA,extras'),
    (-6, 2, f'1,2,"x=y",{csv_line()},wide,junk,NULL, ,more'),
    (-7, 1, "ï»¿" + HEADER),
    (-7, 2, csv_line()),
    (-8, 1, f"ï»¿Shop,{HEADER}"),
    (-8, 2, f"ï»¿north,{csv_line()}"),
    (-9, 1, ""),
]


def _make_archive_rows(lines: list[tuple[int, int, str]]) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line_bytes": line.encode("latin1")}
        for file_id, line_no, line in lines
    ]


def _make_edge_case_rows() -> dict[str, list[dict]]:
    laptops = [
        {**OFFER, **overrides, "laptop_id": BIG_ID + i}
        for i, overrides in enumerate(EDGE_CASE_FIELDS)
    ]
    events = [
        {**offer, "event_id": BIG_ID + i, "laptop_id": BIG_ID + i % 3}
        | {"changed_at": NOON if i % 5 else None, "received_at": NOON}
        for i, offer in enumerate(laptops)
    ]
    lines = [(-5, 3 * i + 2, line) for i, line in enumerate(EDGE_CASE_LINES)]
    lines += [
        (BIG_ID, 1, csv_line()),
        (BIG_ID, 2, csv_line()),
        (BIG_ID, 1_000_001, csv_line()),
    ]
    predictions = [
        _make_prediction_row(1, 500.0, 1e30, "Test"),
        _make_prediction_row(1, -0.0, -5.0, "Test"),
        _make_prediction_row(3, 6.5, 800.0),
        _make_prediction_row(3, 6.5, -inf),
        _make_prediction_row(3, -800.0, -900.0),
        *(_make_prediction_row(900, 229.9, 229.7) for _ in range(7)),
        *(_make_prediction_row(901, 0.1 * i, 0.0, laptop_id=None) for i in range(300)),
        _make_prediction_row(901, 1e7, 0.0),
    ]
    return {
        "laptops": [*laptops, {**OFFER, "laptop_id": -BIG_ID, "ram": "3GB"}],
        "laptop_feed": events + events[:6],
        "laptop_csv_lines": _make_archive_rows(lines),
        "partner_csv_lines": _make_archive_rows(
            [*lines, (-5, 1, HEADER), *_EDGE_CASE_LAYOUTS]
        ),
        "laptop_measures": [
            {"laptop_id": BIG_ID + 5, "fan_db": 1e12, "battery_wh": -inf}
        ],
        "model_runs": [
            {"run_id": 900, "search_id": 9, "label_kind": "price"},
            {"run_id": 901, "search_id": 1, "label_kind": "Price", "gamma": nan},
        ],
        "price_estimates": [
            {**row, "estimate_id": BIG_ID + i} for i, row in enumerate(predictions)
        ],
        "fold_estimates": [
            {
                "run_id": 901,
                "laptop_id": 1,
                "fold_no": fold,
                "actual": 1.0,
                "predicted": 1.0,
            }
            for fold in (-1, 0, 1, 2, 4)
        ],
        "round_estimates": [
            {
                "run_id": 900,
                "laptop_id": 1,
                "split_name": "validation",
                "actual": 1.0,
                "staged": staged,
            }
            for staged in (None, [], [None, 0.5, nan, 1.5, inf, 3.0])
        ],
        "saved_trees": [
            _make_node_row(BIG_ID, 0, 1, leaf_value=-5.0),
            _make_node_row(BIG_ID, 0, -1, "Ram", 1.0),
            _make_node_row(BIG_ID, 4, 1, "Ram", 8.0, leaf_value=99.0),
            _make_node_row(BIG_ID, 4, 2, leaf_value=1.0),
            _make_node_row(BIG_ID, 4, 3, "Weight", 2.0),
            _make_node_row(BIG_ID, 4, 6, "ram", 1.0, leaf_value=7.0),
            _make_node_row(BIG_ID, 4, 7, threshold=3.0, leaf_value=2.0),
            _make_node_row(BIG_ID, 9, 1, "company_Acer", 0.0),
            _make_node_row(BIG_ID, 9, 2, leaf_value=3.0),
            _make_node_row(BIG_ID, 9, 3, leaf_value=inf),
            _make_node_row(-1, 1, 1, "Ram", nan),
            _make_node_row(-1, 2, 2, leaf_value=1.0),
        ],
    }


def write_tables_with_edge_cases(source_dir: str, target_dir: Path) -> str:
    for name, rows in _make_edge_case_rows().items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(combined, target_dir / f"{name}.parquet")
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    for name in _make_edge_case_rows():
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")
    return str(target_dir)
