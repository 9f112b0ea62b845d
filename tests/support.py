"""Helpers to build small input tables and to compare results."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tardywing.schemas import INPUT_SCHEMAS

NAN = float("nan")


def flight(
    dep_delay: float | None = 0.0, arr_delay: float | None = 0.0, **changes: object
) -> dict:
    """Build a flight record from default values and the given column overrides."""
    defaults = {
        "year": 2022,
        "month": 3,
        "day": 14,
        "dep_time": 905,
        "sched_dep_time": 900,
        "arr_time": 1105,
        "carrier": "AA1",
        "flight": 77,
        "origin": "AAA",
        "dest": "BBB",
        "received_at": datetime(2022, 3, 15, 6),
    }
    return {**defaults, "dep_delay": dep_delay, "arr_delay": arr_delay, **changes}


def make_message(
    message_id: int,
    flight_id: int,
    kind: str,
    event_ts: datetime | None,
    **changes: object,
) -> dict:
    """Build a feed message sent one minute after its event time, with the given column overrides."""
    defaults = {
        "sent_at": (event_ts or datetime(2024, 12, 25)) + timedelta(minutes=1),
        "carrier": "AA1",
        "origin": "AAA",
        "dest": "BBB",
        "delay": 20.0,
    }
    return {
        **defaults,
        "message_id": message_id,
        "flight_id": flight_id,
        "kind": kind,
        "event_ts": event_ts,
        **changes,
    }


def make_csv_lines(file_id: int, *lines: str) -> list[dict]:
    """Build the line archive rows for one CSV file."""
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write rows as one Parquet file with the schema of an input table; missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name])),
        path,
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write input tables, and return the folder as a ``data_dir``."""
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.register(path.stem, pq.read_table(path))
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and with a 1e-9 tolerance for doubles."""
    actual_table = actual.toArrow()
    assert list(zip(actual_table.schema.names, actual_table.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    # pandas represents null doubles as NaN, so compare null counts before converting.
    assert [column.null_count for column in actual_table] == [
        column.null_count for column in expected
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual_table),
        _to_sorted_pandas(expected),
        rtol=1e-9,
        atol=1e-9,
    )


def row_multiset(df: DataFrame) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(tuple(row) for row in df.collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(folder: Path) -> set[Path]:
    """Return a table's Parquet data files. File names are unique, so a rewritten file appears as a new one."""
    return {
        path
        for path in folder.rglob("*.parquet")
        if not path.relative_to(folder).parts[0].startswith("_")
    }


def count_parquet_rows(files: Iterable[Path]) -> int:
    """Return the total row count of the given Parquet files."""
    return sum(pq.read_metadata(path).num_rows for path in files)


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas()
    double_columns = [
        field.name for field in table.schema if field.type == pa.float64()
    ]
    sort_columns = [
        name for name in pdf.columns if name not in double_columns
    ] + double_columns
    return pdf.loc[
        pdf.round(dict.fromkeys(double_columns, 6)).sort_values(sort_columns).index
    ].reset_index(drop=True)
