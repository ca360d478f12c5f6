"""Tests for customer onboarding and its random sampling. All names and addresses are synthetic."""

import re
from collections import Counter
from math import sqrt

import pytest
from pyspark.sql import functions as F

from ledgerhound.errors import DataQualityError
from ledgerhound.operators import preparation
from ledgerhound.queries import customers as queries
from ledgerhound.sources.warehouse import Warehouse
from tests.crashes import crash_at_commit
from tests.support import make_customer, make_delivery, collect_sorted_rows

N = 4000


@pytest.fixture
def people(spark):
    return spark.range(N).selectExpr(
        "'c' || id AS customer_id",
        "'Customer_' || id AS name",
        "id || '@bank.example' AS email",
        "DATE '2020-01-01' AS join_date",
        "50 AS risk_score",
    )


def test_masking_is_unique_deterministic_and_idempotent(people):
    masked_df = preparation.mask_placeholder_customers(people, 42)
    identities = collect_sorted_rows(masked_df, "name", "email")
    matches = [
        re.fullmatch(
            r"AutoName_([0-9A-F]{24}) ([0-9A-F]{24})@example\.uk", " ".join(row)
        )
        for row in identities
    ]
    assert len({token for match in matches for token in match.groups()}) == 2 * N
    assert (
        collect_sorted_rows(
            preparation.mask_placeholder_customers(people.repartition(7), 42),
            "name",
            "email",
        )
        == identities
    )
    assert not set(
        collect_sorted_rows(
            preparation.mask_placeholder_customers(people, 43), "name", "email"
        )
    ) & set(identities)
    assert preparation.mask_placeholder_customers(masked_df, 42).isEmpty()


def test_masked_email_collision_fails_the_job(spark, bank, output):
    placeholder = make_customer("c1", name="Customer_1")
    conflicting_email = (
        queries.mask_customers(spark, bank(customers=[placeholder]))
        .first()
        .email.lower()
    )
    with pytest.raises(DataQualityError, match="unique_email"):
        queries.mask_customers(
            spark,
            bank(customers=[placeholder, make_customer("c2", email=conflicting_email)]),
            output,
        )
    assert collect_sorted_rows(Warehouse(spark, output).customers, "name") == [
        ("Customer_1",),
        ("Holder c2",),
    ]


def test_generated_account_type_and_balance_are_uniform_and_independent(people):
    accounts = preparation.generate_missing_accounts(
        people, people.limit(0), 42
    ).collect()
    assert len({account.account_id for account in accounts}) == N
    assert all(1000 <= account.balance <= 10000 for account in accounts)
    bucket_counts = Counter(
        (account.account_type, account.balance < 5500) for account in accounts
    )
    assert len(bucket_counts) == 4 and all(
        abs(count - N / 4) < 1.25 * sqrt(N) for count in bucket_counts.values()
    )


def test_null_customer_id_blocks_backfill_only_when_null_aware(spark, people):
    null_owner_df = spark.sql("SELECT string(NULL) AS customer_id")
    assert preparation.generate_missing_accounts(people, null_owner_df, 42).count() == N
    assert preparation.generate_missing_accounts(
        people, null_owner_df, 42, null_aware=True
    ).isEmpty()
    valid_owner_df = spark.sql("SELECT 'c1' AS customer_id")
    assert (
        preparation.generate_missing_accounts(
            people, valid_owner_df, 42, null_aware=True
        ).count()
        == N - 1
    )


def test_device_owners_are_sampled_uniformly_with_replacement(spark, people):
    devices_df = spark.range(N).selectExpr("'d' || id AS device_id")
    links = collect_sorted_rows(
        preparation.generate_missing_device_links(
            devices_df, people, devices_df.limit(0), 42
        )
    )
    assert len({device_id for _, device_id in links}) == len(links) == N
    assert abs(
        len({customer_id for customer_id, _ in links}) - N * (1 - (1 - 1 / N) ** N)
    ) < 2 * sqrt(N)
    assert (
        collect_sorted_rows(
            preparation.generate_missing_device_links(
                devices_df, people.repartition(5), devices_df.limit(0), 42
            )
        )
        == links
    )


def test_sampling_is_uniform_over_accounts_then_devices(spark):
    accounts_df = spark.sql(
        "VALUES ('a1', 'many'), ('a2', 'one'), ('a3', 'none'), ('a4', NULL) t (account_id, customer_id)"
    )
    links_df = spark.sql(
        "VALUES ('many', 'd1'), ('many', 'd2'), ('many', 'd3'), ('one', 'd1') t (customer_id, device_id)"
    )
    samples = preparation.sample_account_devices(
        accounts_df, links_df, 42, draws=N
    ).collect()
    assert sorted(row.draw for row in samples) == list(range(1, N + 1))
    frequencies = {
        pair: count / N
        for pair, count in Counter(
            (row.account_id, row.device_id) for row in samples
        ).items()
    }
    expected = {("a1", f"d{n}"): 1 / 12 for n in (1, 2, 3)}
    expected |= {("a2", "d1"): 1 / 4, ("a3", None): 1 / 4, ("a4", None): 1 / 4}
    assert frequencies == pytest.approx(expected, abs=0.025)


def test_substitute_identities_are_assigned_randomly(spark, people):
    lookup_df = spark.range(N // 2).selectExpr(
        "id * 3 AS row_num", "'Stand In' AS name", "id || '@other.example' AS email"
    )
    assigned_df = preparation.assign_substitute_identities(
        people, lookup_df, 42
    ).withColumn("n", F.expr("int(substring(customer_id, 2))"))
    distinct_count, mean, correlation = assigned_df.agg(
        F.count_distinct("lookup_row"), F.avg("n"), F.corr("n", "lookup_row")
    ).first()
    assert (
        distinct_count == N // 2
        and mean == pytest.approx(N / 2, rel=0.04)
        and abs(correlation) < 0.08
    )


def test_onboarding_recovers_from_crash_without_duplicates(spark, bank, output):
    feed = [
        make_delivery(
            1, make_customer("c1", name="Customer_1", email="shared@bank.example")
        ),
        make_delivery(2, make_customer("c2", email="SHARED@bank.example ")),
    ]
    input_dir = bank(
        customer_feed=feed,
        devices=[{"device_id": "d1"}],
        accounts=[{"account_id": "ownerless"}],
    )
    with crash_at_commit(2):
        queries.onboard_customers(spark, input_dir, output)
    columns = ["customer_id", "is_new", "masked", "account_count", "devices_added"]
    assert collect_sorted_rows(
        queries.onboard_customers(spark, input_dir, output), *columns
    ) == [("c1", True, True, 1, 1)]
    assert collect_sorted_rows(
        queries.onboard_customers(spark, input_dir, output), *columns
    ) == [("c1", False, False, 1, 0)]
    assert collect_sorted_rows(Warehouse(spark, output).customer_devices) == [
        ("c1", "d1")
    ]


def test_account_backfill_and_device_assignment_are_persisted_and_idempotent(
    spark, bank, output
):
    input_dir = bank(customers=[make_customer("c1")], devices=[{"device_id": "d1"}])
    for job in (queries.backfill_accounts, queries.assign_devices):
        assert [job(spark, input_dir, output).count() for _ in range(2)] == [1, 0]
    warehouse = Warehouse(spark, output)
    assert collect_sorted_rows(warehouse.accounts, "customer_id") == [("c1",)]
    assert collect_sorted_rows(warehouse.customer_devices) == [("c1", "d1")]


def test_backfill_generates_new_id_after_account_is_reassigned(people):
    first_df = preparation.generate_missing_accounts(people, people.limit(0), 42)
    second_df = preparation.generate_missing_accounts(
        people, first_df.withColumn("customer_id", F.lit("someone else")), 42
    )
    assert first_df.union(second_df).select("account_id").distinct().count() == 2 * N
