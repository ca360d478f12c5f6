"""Generate a small banking dataset of edge cases that the schemas allow. All names and addresses are synthetic.

Values are drawn from short lists so that keys collide, amounts land on thresholds, and timestamps are exactly
one window apart, plus or minus a microsecond. Some timestamps fall into a daylight-saving gap.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

CUSTOMERS = [f"c{n:02}" for n in range(28)] + ["", "same", "C00", "é"]
DEVICES = [f"d{n:02}" for n in range(36)] + ["", "same"]
ACCOUNTS = [f"a{n:02}" for n in range(24)] + ["same"]

NAMES = [
    "Ann",
    "Ann",
    "ann ",
    "Bo",
    "Zoë",
    "Zoë",
    "",
    " ",
    "Customer",
    " Customer_1",
    "CUSTOMER\n",
    "customer#4",
]
MERCHANTS = [
    "Shop",
    "Shop",
    "shop",
    "Shop ",
    "",
    "NULL",
    None,
    'Say "hi", ok\\',
    "two\r\nlines",
    "🛒" * 100,
    "～",
]
LOCATIONS = ["Port", "Port", "PORT ", " port", "Hill", "Dale", "", "  ", None]
SEVERITIES = ["Moderate", "High", "High", "Critical", "critical", "High ", "", None]
SCORES = [None, -1, 0, 49, 50, 75, 76, 999]
AMOUNTS = [
    Decimal(text)
    for text in "-9000 0 0.01 12.50 12.50 2000 2000.01 3000 4000 4000.01 6000 6000.01 8000 8000.01".split()
]
MAX_AMOUNT = Decimal("9999999999.99")

_START_TIMES = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2024, 12, 31, 23, 50),
    datetime(2025, 11, 2, 1, 0),
]
_TIME_STEPS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 0, 2, 10, 30, 60, 24 * 60, 72 * 60)
]


class _RandomDataGenerator(Random):
    def time(self) -> datetime:
        jitter = timedelta(microseconds=self.choice([-1, 0, 0, 1]))
        return (
            self.choice(_START_TIMES)
            + self.choice(_TIME_STEPS)
            + self.choice(_TIME_STEPS)
            + jitter
        )

    def reference(self, ids: list[str]) -> str | None:
        """Return a skewed foreign key: the first ID a third of the time, and occasionally null or an unknown ID."""
        return self.choices([ids[0], self.choice(ids), None, "gone"], [33, 57, 5, 5])[0]

    def spoilt(self, value):
        invalid_values = [None, "é" * 101] if isinstance(value, str) else [None]
        return self.choice(invalid_values) if self.random() < 0.06 else value

    def email(self, num_users: int) -> str:
        template = self.choice(
            [
                "{}@x.example",
                "{}@X.example  ",
                " {}@x.example",
                "{}+a+b@x.example",
                "{}+a",
                "{}@x+y@z",
            ]
        )
        return template.format(f"p{self.randrange(num_users)}")

    def profile(self, customer_id: str | None, email: str) -> dict:
        join_date = date(self.choice([2020, 2021]), 1, self.choice([1, 2]))
        values = {
            "name": self.choice(NAMES),
            "email": email,
            "join_date": join_date,
            "risk_score": self.choice(SCORES),
        }
        return {"customer_id": customer_id, **values}

    def payment(self, transaction_id: str | None, links: list[tuple[str, str]]) -> dict:
        random_pair = (self.reference(CUSTOMERS), self.reference(DEVICES))
        customer_id, device_id = self.choice(
            [links[0], self.choice(links), random_pair]
        )
        return {
            "transaction_id": transaction_id,
            "account_id": self.reference(ACCOUNTS),
            "customer_id": customer_id,
            "device_id": device_id,
            "amount": self.choice(AMOUNTS) if self.random() > 0.01 else MAX_AMOUNT,
            "merchant": self.choice(MERCHANTS),
            "location": self.choice(LOCATIONS),
            "timestamp": self.time(),
        }

    def log(self, rows: list[dict]) -> list[dict]:
        """Return the rows as shuffled feed deliveries with non-contiguous IDs and some duplicates."""
        deliveries = [
            {"delivery_id": 7 * n - 70, "received_at": self.time(), **row}
            for n, row in enumerate(rows)
        ]
        deliveries += self.choices(deliveries, k=len(deliveries) // 5)
        return self.sample(deliveries, len(deliveries))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    links = {
        (rng.choice([*CUSTOMERS, "gone"]), rng.choice([*DEVICES, "gone"]))
        for _ in range(42)
    }
    links |= {(customer_id, "d00") for customer_id in ("c01", "c02", "gone")} | {
        ("same", "same")
    }
    links = [("c00", "d00"), *sorted(links - {("c00", "d00")})]
    emails = rng.sample(sorted({rng.email(20) for _ in range(200)}), len(CUSTOMERS))
    transactions = [rng.payment(f"t{n:03}", links) for n in range(500)]
    for row in transactions:
        row["is_flagged"] = (
            rng.choice([True, False, None])
            or row["location"] == "Hill"
            or rng.choice([False, None])
        )
        row["reason"] = rng.choice([None, "", "High amount"])

    def corrupt_row(row: dict) -> dict:
        return {column: rng.spoilt(value) for column, value in row.items()}

    payments = [rng.payment(f"t{rng.randrange(460, 680)}", links) for _ in range(320)]
    profiles = [
        rng.profile(f"c{rng.randrange(60):02}", rng.email(40)) for _ in range(140)
    ]
    return {
        "customers": [rng.profile(*pair) for pair in zip(CUSTOMERS, emails)],
        "accounts": [_make_account(rng, account_id) for account_id in ACCOUNTS],
        "devices": [_make_device(rng, device_id) for device_id in DEVICES],
        "customer_devices": [
            {"customer_id": customer_id, "device_id": device_id}
            for customer_id, device_id in links
        ],
        "bank_transactions": transactions,
        "fraud_alerts": [_make_alert(rng, f"l{n:03}") for n in range(160)],
        "transaction_feed": rng.log([corrupt_row(row) for row in payments]),
        "customer_feed": rng.log([corrupt_row(row) for row in profiles]),
        "identity_lookup": [_make_identity(rng, n**3 - 9) for n in range(36)],
        "review_outcomes": [_make_review(rng, review_id) for review_id in range(300)],
    }


def _make_account(rng: _RandomDataGenerator, account_id: str) -> dict:
    return {
        "account_id": account_id,
        "customer_id": rng.reference(CUSTOMERS),
        "account_type": rng.choice(["Savings", "Checking", ""]),
        "balance": rng.choice([None, MAX_AMOUNT, *AMOUNTS]),
    }


def _make_device(rng: _RandomDataGenerator, device_id: str) -> dict:
    ip_address = rng.choice(
        [
            "10.0.0.1",
            " 10.0.0.1",
            "10.0.0.2",
            "FE80::1",
            "fe80::1",
            " Unknown",
            "",
            None,
        ]
    )
    return {
        "device_id": device_id,
        "device_type": rng.choice(["Phone", "Kiosk", "", None]),
        "ip_address": ip_address,
    }


def _make_alert(rng: _RandomDataGenerator, alert_id: str) -> dict:
    message = f"Transaction of ${rng.choice(AMOUNTS):.2f} flagged for review"
    return {
        "alert_id": alert_id,
        "transaction_id": rng.reference([f"t{n:03}" for n in range(560)]),
        "severity": rng.choice(SEVERITIES),
        "description": rng.choice(
            [
                message,
                message,
                message + "\n",
                message.replace(".", ","),
                "By staff",
                None,
            ]
        ),
        "created_at": rng.spoilt(rng.time()),
    }


def _make_identity(rng: _RandomDataGenerator, row_num: int) -> dict:
    email = rng.email(25) if rng.random() > 0.1 else None
    return {
        "row_num": row_num,
        "name": rng.choice([*NAMES, None, None]),
        "email": email,
    }


def _make_review(rng: _RandomDataGenerator, review_id: int) -> dict:
    return {
        "review_id": review_id,
        "transaction_id": f"t{rng.randrange(0, 520, 3):03}",
        "is_fraud": rng.choice([True, False, None]),
        "reviewed_at": rng.time(),
    }
