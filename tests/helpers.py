"""Helpers for building test inputs, running DuckDB queries and comparing results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from pricewright.plans.offers import OFFER_CSV, OFFER_SCHEMA

# A valid synthetic offer; tests override individual fields.
OFFER = {
    "laptop_id": 1,
    "company": "Acer",
    "product": "Plain 15",
    "type_name": "Notebook",
    "inches": 15.6,
    "screen_resolution": "Full HD 1920x1080",
    "cpu": "Intel C5 2.5GHz",
    "ram": "8GB",
    "memory": "256GB SSD",
    "gpu": "Nvidia VX 520",
    "op_sys": "No OS",
    "weight": "2.1kg",
    "price_euros": 700.0,
}
HEADER = ",".join(OFFER_CSV.header)


def offers(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create a DataFrame with one offer per dict of field overrides, with IDs starting at 1."""
    records = [
        {**OFFER, "laptop_id": laptop_id, **override}
        for laptop_id, override in enumerate(overrides, 1)
    ]
    return spark.createDataFrame(records, OFFER_SCHEMA)


def csv_line(**overrides) -> str:
    """Format an offer as a CSV line. Fields are not quoted or escaped."""
    return ",".join(str(value) for value in {**OFFER, **overrides}.values())


def write_delivery_file(
    base_dir: Path, file_id: int, lines: list[str], line_ending: str = "\n"
) -> None:
    path = base_dir / f"file_id={file_id}" / "offers.csv"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode("latin1"))


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=_row_sort_key)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Run DuckDB SQL over views of the tables in ``data_dir`` and return the connection to fetch from."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.execute(statement)


def spark_type(duckdb_type: object) -> str:
    name = str(duckdb_type).lower()
    if name.endswith("[]"):
        return f"array<{spark_type(name.removesuffix('[]'))}>"
    return {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}.get(
        name, name
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert _is_close(
            tuple(actual_row), tuple(expected_row)
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"


def _row_sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so floating-point error cannot reorder rows that have a key."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(a, b) -> bool:
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
