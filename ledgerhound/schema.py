"""Schemas and constraints for every table.

Parquet does not enforce primary keys, foreign keys, lengths or defaults. They are declared once here,
enforced on load and checked by the audits.
"""

from dataclasses import dataclass

MONEY_TYPE = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(22,2)"

# Sentinel default that resolves to the timestamp of the run that inserts the row.
NOW = "now"


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is a string and applies only when an insert omits the column."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    default: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A reference to the primary key of ``parent``. Loads reject violating rows with the reason ``fault``."""

    parent: "Table"
    fault: str

    @property
    def columns(self) -> list[str]:
        return list(self.parent.key)


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints. In a log, ``key`` is the offset, and rows that share it are duplicates."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    references: tuple[ForeignKey, ...] = ()
    unique_email: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def parents(self) -> list["Table"]:
        return [foreign_key.parent for foreign_key in self.references]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)


CUSTOMERS = Table(
    "customers",
    key=("customer_id",),
    fields=(
        Field("customer_id", required=True),
        Field("name", required=True, max_length=100),
        Field("email", required=True, max_length=100),
        Field("join_date", "date", required=True),
        Field("risk_score", "int", default="50"),
    ),
    unique_email=True,
)
_CUSTOMER_FK = ForeignKey(CUSTOMERS, "unknown_customer")

ACCOUNTS = Table(
    "accounts",
    key=("account_id",),
    fields=(
        Field("account_id", required=True),
        Field("customer_id"),
        Field("account_type", required=True, max_length=20),
        Field("balance", MONEY_TYPE, default="0.00"),
    ),
    references=(_CUSTOMER_FK,),
)

DEVICES = Table(
    "devices",
    key=("device_id",),
    fields=(
        Field("device_id", required=True),
        Field("device_type", max_length=50),
        Field("ip_address", max_length=45),
    ),
)
_DEVICE_FK = ForeignKey(DEVICES, "unknown_device")

CUSTOMER_DEVICES = Table(
    "customer_devices",
    key=("customer_id", "device_id"),
    fields=(Field("customer_id", required=True), Field("device_id", required=True)),
    references=(_CUSTOMER_FK, _DEVICE_FK),
)

_PAYMENT_FIELDS = (
    Field("transaction_id", required=True),
    Field("account_id"),
    Field("customer_id"),
    Field("device_id"),
    Field("amount", MONEY_TYPE, required=True),
    Field("merchant", max_length=100),
    Field("location", max_length=100),
    Field("timestamp", "timestamp_ntz", required=True),
)
PAYMENT_COLUMNS = tuple(field.name for field in _PAYMENT_FIELDS)

BANK_TRANSACTIONS = Table(
    "bank_transactions",
    key=("transaction_id",),
    fields=(
        *_PAYMENT_FIELDS,
        Field("is_flagged", "boolean", default="false"),
        Field("reason", max_length=255),
    ),
    references=(
        ForeignKey(ACCOUNTS, "unknown_account"),
        _CUSTOMER_FK,
        _DEVICE_FK,
        ForeignKey(CUSTOMER_DEVICES, "unlinked_device"),
    ),
)

FRAUD_ALERTS = Table(
    "fraud_alerts",
    key=("alert_id",),
    fields=(
        Field("alert_id", required=True),
        Field("transaction_id"),
        Field("severity", max_length=20),
        Field("description", max_length=255),
        Field("created_at", "timestamp_ntz", default=NOW),
    ),
    references=(ForeignKey(BANK_TRANSACTIONS, "unknown_transaction"),),
)

_DELIVERY_FIELDS = (
    Field("delivery_id", "bigint"),
    Field("received_at", "timestamp_ntz"),
)

TRANSACTION_FEED = Table(
    "transaction_feed", ("delivery_id",), (*_DELIVERY_FIELDS, *_PAYMENT_FIELDS)
)

CUSTOMER_FEED = Table(
    "customer_feed", ("delivery_id",), (*_DELIVERY_FIELDS, *CUSTOMERS.fields)
)

ACCOUNT_FEED = Table(
    "account_feed", ("delivery_id",), (*_DELIVERY_FIELDS, *ACCOUNTS.fields)
)

DEVICE_FEED = Table(
    "device_feed", ("delivery_id",), (*_DELIVERY_FIELDS, *DEVICES.fields)
)

LINK_FEED = Table(
    "link_feed", ("delivery_id",), (*_DELIVERY_FIELDS, *CUSTOMER_DEVICES.fields)
)

INSERT_REQUESTS = Table(
    "insert_requests",
    key=("request_id",),
    fields=(
        Field("request_id", "bigint"),
        Field("received_at", "timestamp_ntz"),
        Field("target_table"),
        Field("payload"),
    ),
)

IDENTITY_LOOKUP = Table(
    "identity_lookup",
    key=("row_num",),
    fields=(Field("row_num", "bigint"), Field("name"), Field("email")),
)

REVIEW_OUTCOMES = Table(
    "review_outcomes",
    key=("review_id",),
    fields=(
        Field("review_id", "bigint"),
        Field("transaction_id"),
        Field("is_fraud", "boolean"),
        Field("reviewed_at", "timestamp_ntz"),
    ),
)

# The six stored tables in dependency order: parents before the tables that reference them.
STORED_TABLES = (
    CUSTOMERS,
    ACCOUNTS,
    DEVICES,
    CUSTOMER_DEVICES,
    BANK_TRANSACTIONS,
    FRAUD_ALERTS,
)

_FEEDS = (TRANSACTION_FEED, CUSTOMER_FEED, ACCOUNT_FEED, DEVICE_FEED, LINK_FEED)

TABLES = {
    table.name: table
    for table in (
        *STORED_TABLES,
        *_FEEDS,
        INSERT_REQUESTS,
        IDENTITY_LOOKUP,
        REVIEW_OUTCOMES,
    )
}
