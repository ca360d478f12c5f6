"""Tests comparing raw insert handling with a row-by-row reference. Malformed payloads and emails are synthetic."""

import json
import re
from collections import Counter
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from ledgerhound.operators.requests import conform_to_schema
from ledgerhound.plans.loading import REQUEST_QUARANTINE
from ledgerhound.queries.common import RUN_TIME
from ledgerhound.queries.loading import conform_schema, load_insert_requests
from ledgerhound.schema import ACCOUNTS, FRAUD_ALERTS, MONEY_TYPE, STORED_TABLES, TABLES
from ledgerhound.sources.tables import Folder
from ledgerhound.sources.warehouse import Warehouse
from tests.crashes import crash_at_commit
from tests.support import (
    NOON,
    assert_same_rows,
    make_customer,
    connect_duckdb,
    collect_sorted_rows,
    write_tables,
)

DEFAULTS = {
    "risk_score": "50",
    "balance": "0.00",
    "is_flagged": "false",
    "created_at": "2026-03-01 00:00:00.000000",
}

PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"device_id": "x"}]',
    "{",
    '{"device_id": "x"} and more',
    '{"device_id": "x"}]',
    '{"device_id": "x"},{}',
    '{"device_id": "x"}{}',
    "{'device_id': 'x'}",
    '{"device_id": 01}',
    '{"device_id": "x",}',
    '{"device_id": "a\tb"}',
    '{"device_id": NaN}',
    '{"a": [1,], "device_id": "x"}',
    "{}",
    ' {"device_id": "padded"}\n',
    '{"Device_Id": "x"}',
    '{"device_id": "first", "device_id": "last"}',
    '{"device_id": "x", "device_id": null}',
    '{"device_id": "y", "extra": {"k": 1, "k": 2}, "amount": []}',
    '{"device_id": {"k": 1, "k": 2}}',
    '{"device\\u005fid": "escaped"}',
    '{"device_id": "z", "_seal": 5}',
    f'{{"device_id": {"7" * 4000}, "a\\"1": [-{"7" * 4000} , 1.{"7" * 4000}, "{"7" * 4000},"]}}',
    f'{{{"7" * 4000}: 1, "device_id": "x"}}',
    f'{{"device_id": 0{"7" * 4000}}}',
]
VALUES = {
    ("devices", "device_type"): [
        "1.0",
        "1e2",
        "true",
        '"true"',
        "[1]",
        "{}",
        '""',
        "-12",
        "1" * 51,
        "1" * 4000,
        "1" * 4000 + "e1",
        '"\\ud83d\\uded2"',
    ],
    ("customers", "risk_score"): [
        '"007"',
        '"-0"',
        '"+1"',
        '" 1"',
        '"1\\n"',
        "2147483648",
        "-2147483648",
        '"١"',
        "null",
    ],
    ("accounts", "balance"): [
        '"1.005"',
        '"-1.005"',
        '"-0.001"',
        '".5"',
        '"5."',
        '"1e3"',
        "12",
        "1.5",
        '"9999999999.995"',
    ],
    ("bank_transactions", "amount"): [
        '"9999999999.994"',
        f'"{"0" * 45}1.{"4" * 45}"',
        "9" * 45,
        '"NaN"',
    ],
    ("bank_transactions", "is_flagged"): ["0", "1", '"1"', "2", "true", '"01"', "null"],
    ("customers", "join_date"): [
        '"2024-02-29"',
        '"2025-02-29"',
        '"2025-1-5"',
        '"0001-01-01"',
        '"0000-01-01"',
        "20250105",
    ],
    ("fraud_alerts", "created_at"): [
        f'"2025-03-09{time}"'
        for time in (
            "",
            " 02:30:00",
            " 02:30:00.5",
            " 02:30:00.1234567",
            "T02:30:00",
            " 24:00:00",
            " 23:59:60",
        )
    ],
}


def make_valid_row(table: str, key: str, **overrides) -> dict:
    base_values = {
        "name": "N",
        "email": f"{key}@x.example",
        "join_date": "2025-01-01",
        "account_type": "Savings",
    }
    return {
        TABLES[table].key[0]: key,
        **base_values,
        "amount": "1",
        "timestamp": "2025-01-01 00:00:00",
        **overrides,
    }


DEPENDENT_REQUESTS = [
    (
        "fraud_alerts",
        make_valid_row("fraud_alerts", "before its parents", transaction_id="t1"),
    ),
    (
        "bank_transactions",
        make_valid_row("bank_transactions", "t1", customer_id="new", device_id="last"),
    ),
    (
        "bank_transactions",
        make_valid_row(
            "bank_transactions", "unlinked", customer_id="stored", device_id="last"
        ),
    ),
    (
        "fraud_alerts",
        make_valid_row(
            "fraud_alerts", "of a rejected parent", transaction_id="unlinked"
        ),
    ),
    *[("customer_devices", {"customer_id": "new", "device_id": "last"})] * 2,
    ("customers", make_valid_row("customers", "new", name=None)),
    ("customers", make_valid_row("customers", "new")),
    ("customers", make_valid_row("customers", "stored", email="free@x.example")),
    (
        "customers",
        make_valid_row("customers", "takes the free email", email="FREE@x.example"),
    ),
    ("customers", make_valid_row("customers", "clash", email="NEW@x.example  ")),
    ("customers", make_valid_row("customers", "clash")),
    ("accounts", make_valid_row("accounts", "a1", customer_id="clash")),
    ("accounts", make_valid_row("accounts", "a1")),
    *[
        (target, make_valid_row("devices", "d"))
        for target in (None, "DEVICES", "devices ", "insert_requests")
    ],
]


@pytest.fixture(scope="module")
def hostile_bank(tmp_path_factory) -> str:
    requests = [("devices", payload) for payload in PAYLOADS] + [
        (table, json.dumps(row)) for table, row in DEPENDENT_REQUESTS
    ]
    for (table, column), values in VALUES.items():
        for n, value in enumerate(values):
            requests.append(
                (
                    table,
                    json.dumps(make_valid_row(table, f"{column}{n}"))[:-1]
                    + f', "{column}": {value}}}',
                )
            )
    rows = [
        {
            "request_id": n,
            "received_at": NOON,
            "target_table": table,
            "payload": payload,
        }
        for n, (table, payload) in enumerate(requests)
    ]
    return write_tables(
        tmp_path_factory.mktemp("hostile"),
        insert_requests=rows + rows[::3],
        customers=[make_customer("stored")],
    )


def parse_value(value, type_name: str) -> str | None:
    if type(value) not in (str, int):
        return None
    text = str(value)

    def matches(pattern: str) -> bool:
        return bool(re.fullmatch(pattern, text, re.ASCII))

    try:
        if type_name == "int":
            return (
                str(int(text))
                if matches(r"-?\d+") and -(2**31) <= int(text) < 2**31
                else None
            )
        if type_name == MONEY_TYPE and matches(r"-?\d+(\.\d+)?"):
            amount = Decimal(text).quantize(
                Decimal("0.01"), ROUND_HALF_UP, Context(prec=99)
            )
            return str(amount + 0) if abs(amount) < 10**10 else None
        if type_name == "date" and matches(r"\d{4}-\d\d-\d\d"):
            return date.fromisoformat(text).isoformat()
        if type_name == "timestamp_ntz" and matches(
            r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
        ):
            return datetime.fromisoformat(text).isoformat(" ", "microseconds")
    except ValueError:
        return None
    return {"string": text, "boolean": {"0": "false", "1": "true"}.get(text)}.get(
        type_name
    )


def parse_payload(
    table: str, payload: str | None
) -> dict[str, tuple[str, str | None]] | None:
    try:
        raw_fields = json.loads(payload, parse_constant=int)
    except (TypeError, ValueError):
        return None
    if not isinstance(raw_fields, dict) or table not in [
        stored_table.name for stored_table in STORED_TABLES
    ]:
        return None
    parsed_fields = {}
    for field in TABLES[table].fields:
        if field.name not in raw_fields:
            parsed_fields[field.name] = (
                ("default", DEFAULTS[field.name])
                if field.name in DEFAULTS
                else ("omitted", None)
            )
        elif (value := parse_value(raw_fields[field.name], field.type)) is not None:
            parsed_fields[field.name] = ("given", value)
        else:
            parsed_fields[field.name] = (
                "null" if raw_fields[field.name] is None else "unreadable",
                None,
            )
    return parsed_fields


def parse_requests(folder: str) -> list[tuple]:
    requests = connect_duckdb(folder).sql(
        "SELECT DISTINCT request_id, target_table, payload FROM insert_requests ORDER BY 1"
    )
    return [
        (request_id, table, parse_payload(table, payload))
        for request_id, table, payload in requests.fetchall()
    ]


def reference_outcomes(folder: str) -> list[tuple]:
    conn = connect_duckdb(folder)
    requests = parse_requests(folder)
    existing_keys = {
        table: set(
            conn.sql(f"SELECT {', '.join(table.key)} FROM {table.name}").fetchall()
        )
        for table in STORED_TABLES
    }
    seen_keys = {table: set(table_keys) for table, table_keys in existing_keys.items()}
    emails = {
        email.rstrip(" ").lower()
        for (email,) in conn.sql("SELECT email FROM customers").fetchall()
    }

    def process_request(table, parsed_fields) -> str:
        if parsed_fields is None:
            return "malformed"
        if any(origin == "unreadable" for origin, _ in parsed_fields.values()):
            return "bad_value"
        row = {name: value for name, (_, value) in parsed_fields.items()}
        if any(field.required and row[field.name] is None for field in table.fields):
            return "missing_value"
        if any(
            field.max_length and len(row[field.name] or "") > field.max_length
            for field in table.fields
        ):
            return "too_long"
        for parent in table.parents:
            if (
                None not in (foreign_key := tuple(row[name] for name in parent.key))
                and foreign_key not in existing_keys[parent]
            ):
                return "unknown_parent"
        if (key := tuple(row[name] for name in table.key)) in seen_keys[table]:
            return "duplicate_key"
        seen_keys[table].add(key)
        if table.unique_email:
            if (email := row["email"].rstrip(" ").lower()) in emails:
                return "duplicate_email"
            emails.add(email)
        existing_keys[table].add(key)
        return "accepted"

    outcomes = {
        request_id: process_request(table, parsed_fields)
        for table in STORED_TABLES
        for request_id, target, parsed_fields in requests
        if target == table.name
    }
    return [
        (request_id, target, outcomes.get(request_id, "unknown_table"))
        for request_id, target, _ in requests
    ]


parametrize_banks = pytest.mark.parametrize(
    "folder", ["hostile_bank", "sample_bank", "empty_bank"], indirect=True
)


@parametrize_banks
def test_fields_are_parsed_strictly(spark, folder, output):
    parsed_requests = [
        (request_id, table, parsed_fields)
        for request_id, table, parsed_fields in parse_requests(folder)
        if parsed_fields
    ]
    assert_same_rows(
        conform_schema(spark, folder, output),
        [
            (request_id, table, column, *field)
            for request_id, table, parsed_fields in parsed_requests
            for column, field in parsed_fields.items()
        ],
    )
    balances = [
        (request_id, parsed_fields["balance"][1])
        for request_id, table, parsed_fields in parsed_requests
        if table == "accounts"
    ]
    conformed_df = Warehouse(spark, output)["accounts_conformed"].select(
        "request_id", "balance"
    )
    assert_same_rows(
        conformed_df,
        [(request_id, text and Decimal(text)) for request_id, text in balances],
    )


@parametrize_banks
def test_each_request_is_appended_or_quarantined(spark, folder, output):
    expected = reference_outcomes(folder)
    assert_same_rows(load_insert_requests(spark, folder, output), expected)

    warehouse = Warehouse(spark, output)
    appended_counts = Counter(row[1] for row in expected if row[2] == "accepted")
    for table in STORED_TABLES:
        assert (
            warehouse[table.name].count()
            == Folder(spark, folder)[table.name].count() + appended_counts[table.name]
        )
    quarantine_df = warehouse[REQUEST_QUARANTINE]
    assert "payload" in quarantine_df.columns
    assert collect_sorted_rows(quarantine_df, "request_id", "outcome") == [
        (request_id, outcome)
        for request_id, _, outcome in expected
        if outcome != "accepted"
    ]


def test_restarted_load_is_idempotent(spark, hostile_bank, output):
    with crash_at_commit(2, after=True):
        load_insert_requests(spark, hostile_bank, output)
    warehouse_before = Warehouse(spark, output)
    expected_on_retry = [
        (*key, outcome.replace("accepted", "duplicate_key"))
        for *key, outcome in reference_outcomes(hostile_bank)
    ]
    assert_same_rows(
        load_insert_requests(spark, hostile_bank, output), expected_on_retry
    )
    for name in [REQUEST_QUARANTINE, *(table.name for table in STORED_TABLES)]:
        assert Warehouse(spark, output)[name].count() == warehouse_before[name].count()


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    null_balance_df = spark.sql(
        "SELECT 7 AS account_id, NULL AS balance, 'ignored' AS extra"
    )
    assert collect_sorted_rows(
        conform_to_schema(null_balance_df, ACCOUNTS, RUN_TIME)
    ) == [("7", None, None, None)]
    assert collect_sorted_rows(
        conform_to_schema(null_balance_df.drop("balance"), ACCOUNTS, RUN_TIME)
    ) == [("7", None, None, Decimal("0.00"))]
    assert collect_sorted_rows(
        conform_to_schema(spark.sql("SELECT 'l1' AS alert_id"), FRAUD_ALERTS, RUN_TIME),
        "created_at",
    ) == [(RUN_TIME,)]
