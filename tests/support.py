"""Test helpers for building input tables and comparing results."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerhound.queries.common import load_reference_sql
from ledgerhound.schema import MONEY_TYPE, TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(12, 2),
}

NOON = datetime(2025, 6, 2, 12)


def write_rows(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in TABLES[table_name].fields]
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write each table as a directory with one Parquet file. Columns missing from a row are null."""
    for name in TABLES:
        (data_dir / f"{name}.parquet").mkdir()
        write_rows(
            data_dir / f"{name}.parquet" / "0.parquet", name, tables.get(name, [])
        )
    return str(data_dir)


def make_customer(customer_id: str, **values) -> dict:
    """Build a synthetic customer record."""
    defaults = {
        "name": f"Holder {customer_id}",
        "email": f"{customer_id}@bank.example",
        "join_date": date(2020, 1, 1),
    }
    return {"customer_id": customer_id, **defaults, **values}


def payment(transaction_id: str | None, amount: str | int, **values) -> dict:
    return {
        "transaction_id": transaction_id,
        "amount": Decimal(amount),
        "timestamp": NOON,
        **values,
    }


def make_delivery(delivery_id: int, row: dict) -> dict:
    return {"delivery_id": delivery_id, "received_at": NOON, **row}


def make_device_link_tables(pairs: Iterable[tuple[str, str]]) -> dict[str, list[dict]]:
    """Build the customer, device and link tables from (customer_id, device_id) pairs."""
    pairs = sorted(set(pairs))
    return {
        "customers": [
            make_customer(customer_id)
            for customer_id in sorted({customer_id for customer_id, _ in pairs})
        ],
        "devices": [
            {"device_id": device_id}
            for device_id in sorted({device_id for _, device_id in pairs})
        ],
        "customer_devices": [
            {"customer_id": customer_id, "device_id": device_id}
            for customer_id, device_id in pairs
        ],
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (v is None, round(v, 6) if isinstance(v, float) else v) for v in row
        ],
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    approx_expected = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
            for v in row
        )
        for row in sort_rows(expected)
    ]
    assert collect_sorted_rows(actual_df) == approx_expected


def assert_matches_sql(actual_df: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that a DataFrame matches the result of its reference SQL and return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_reference_sql()[query_name])
        assert actual_df.columns == expected.columns
        rows = expected.fetchall()
    assert_same_rows(actual_df, rows)
    return len(rows)


def get_query_plan(df: DataFrame) -> str:
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    assert plan.startswith("== Physical Plan ==")
    return plan


def area_under_roc(scores: Sequence[float], labels: Sequence[bool]) -> float:
    ranks = pd.Series(scores).rank()
    positives = sum(labels)
    return (
        (ranks[list(labels)].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
