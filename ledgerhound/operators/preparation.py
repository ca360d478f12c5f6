"""Customer data preparation: new customers, masking, account and device link backfills, and substitute identities.

Each operator returns only new or changed rows. Random values depend on the seed and the row ids,
never on row order.
"""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.seeded import derived_uuid, draw, seeded_hex_token
from ledgerhound.functions.text import email_key, is_placeholder_name
from ledgerhound.functions.times import timestamp_literal
from ledgerhound.operators.validation import filter_well_formed
from ledgerhound.primitives.keyed import get_first_per_key, filter_by_keys, skew_join
from ledgerhound.primitives.ordered import (
    assign_row_numbers,
    with_running_aggregates,
    slice_by_uniform_position,
    slice_by_quantiles,
)
from ledgerhound.schema import CUSTOMERS, MONEY_TYPE
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import Tables

# Prefix and suffix added to the tokens in masked names and emails.
MASKED_NAME_PREFIX = "AutoName_"
MASKED_EMAIL_SUFFIX = "@example.uk"

# Account types and the inclusive opening balance range, in cents, for backfilled accounts.
ACCOUNT_TYPES = ("Savings", "Checking")
OPENING_CENTS = (100_000, 1_000_000)

# Merchant, location and reason values that identify a probe transaction.
PROBE_MERCHANT = "SeverityTestMerchant"
PROBE_LOCATION = "SeverityCity"
PROBE_REASON = "Inserted for severity test"


def filter_new_customers(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Return well-formed sign-ups with a new id and email, deduplicated to the first delivery by id, then email."""
    sign_ups = filter_well_formed(feed, CUSTOMERS).withColumn("email_key", email_key())
    existing = customers.withColumn("email_key", email_key())
    new_customers = sign_ups
    for key in ("customer_id", "email_key"):
        new_customers = skew_join(
            new_customers,
            filter_by_keys(existing, sign_ups, [key]).select(key),
            key,
            "left_anti",
        )
    for key in ("customer_id", "email_key"):
        new_customers = get_first_per_key(new_customers, [key], "delivery_id")
    return new_customers.select(*CUSTOMERS.columns)


def mask_placeholder_customers(
    customers: DataFrame, seed: int, pattern: str = "customer_%", width: int = 24
) -> DataFrame:
    """Return customers whose name matches ``pattern``, with name and email masked by independent tokens.

    Eight-digit tokens are likely to collide at around 77,000 customers; 24 digits are safe for billions.
    """
    name = F.concat(
        F.lit(MASKED_NAME_PREFIX),
        seeded_hex_token(seed, "masked name", "customer_id", width=width),
    )
    email = F.concat(
        seeded_hex_token(seed, "masked email", "customer_id", width=width),
        F.lit(MASKED_EMAIL_SUFFIX),
    )
    return customers.where(is_placeholder_name(pattern)).withColumns(
        {"name": name, "email": email}
    )


def generate_missing_accounts(
    customers: DataFrame, accounts: DataFrame, seed: int, null_aware: bool = False
) -> DataFrame:
    """Generate an account with a random type and balance for each customer without one.

    ``null_aware`` applies ``NOT IN`` semantics: a null owner could be any customer, so if one exists no rows are returned.
    """
    without_account = customers.join(
        accounts.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    if null_aware:
        without_account = without_account.where(
            ~accounts.where("customer_id IS NULL").exists()
        )
    min_cents, max_cents = OPENING_CENTS
    type_index = draw(seed, "account type", "customer_id") % len(ACCOUNT_TYPES)
    balance_cents = (
        draw(seed, "balance", "customer_id") % (max_cents - min_cents + 1) + min_cents
    )
    return without_account.select(
        _generate_id(accounts, f"{seed}:account", "customer_id").alias("account_id"),
        "customer_id",
        F.lit(list(ACCOUNT_TYPES))[type_index].alias("account_type"),
        (balance_cents * Decimal("0.01")).cast(MONEY_TYPE).alias("balance"),
    )


def _generate_id(table: DataFrame, salt: str, key: str) -> Column:
    """Derive a UUID, mixing in the table's row count so that a later run with the same seed never reuses an id."""
    return derived_uuid(salt, table.select(F.count("*")).scalar(), key)


def assign_random_index(
    df: DataFrame, key: str, seed: int, salt: str
) -> tuple[DataFrame, int]:
    """Add a zero-based index, ``place``, in random order and return the result with its row count.

    Uniform sampling then reduces to an equi-join on a random index.
    """
    randomized = slice_by_uniform_position(
        df.withColumn("_draw", draw(seed, salt, key)), "_draw"
    )
    indexed, row_count = assign_row_numbers(randomized, ["_draw", key], "place")
    return indexed.drop("_draw"), row_count


def generate_missing_device_links(
    devices: DataFrame, customers: DataFrame, links: DataFrame, seed: int
) -> DataFrame:
    """Link each unlinked device to a customer sampled uniformly with replacement."""
    owners, num_owners = assign_random_index(
        customers.select("customer_id"), "customer_id", seed, "owner order"
    )
    unlinked = devices.join(
        links.select("device_id").distinct(), "device_id", "left_anti"
    )
    assignments = unlinked.select(
        "device_id",
        (draw(seed, "owner", "device_id") % max(num_owners, 1)).alias("place"),
    )
    return skew_join(assignments, owners, "place").select("customer_id", "device_id")


def sample_account_devices(
    accounts: DataFrame, links: DataFrame, seed: int, draws: int | None = None
) -> DataFrame:
    """Sample ``draws`` accounts (default: the account count) uniformly with replacement, numbered from 1.

    Each sample includes one of the owner's devices, or null if there is none. Devices are joined by index,
    which avoids a Cartesian product for owners with many accounts and many devices.
    """
    indexed, num_accounts = assign_random_index(
        accounts.select("account_id", "customer_id"),
        "account_id",
        seed,
        "account order",
    )
    sample_ids = accounts.sparkSession.range(
        1, (num_accounts if draws is None else draws) + 1
    ).toDF("draw")
    samples = sample_ids.withColumn(
        "place", draw(seed, "account", "draw") % max(num_accounts, 1)
    ).join(indexed, "place")

    device_counts = links.groupBy("customer_id").agg(F.count("*").alias("choices"))
    with_device_index = skew_join(
        samples, device_counts, "customer_id", "left"
    ).withColumn("pick", draw(seed, "device", "draw") % F.col("choices") + 1)
    randomized = slice_by_uniform_position(
        links.withColumn("_draw", draw(seed, "device order", "device_id")), "_draw"
    )
    devices = with_running_aggregates(
        randomized, ["customer_id"], ["_draw", "device_id"], sums={"pick": F.lit(1)}
    )
    with_device = skew_join(with_device_index, devices, ["customer_id", "pick"], "left")
    return with_device.select("draw", "account_id", "customer_id", "device_id")


def assign_substitute_identities(
    customers: DataFrame, lookup: DataFrame, seed: int
) -> DataFrame:
    """Return the customers assigned a substitute name and email, along with the source ``lookup_row``.

    The i-th customer in random order is assigned the i-th lookup row that is complete and has an unused email.
    """
    candidates = lookup.where("email IS NOT NULL").withColumn("email_key", email_key())
    existing_emails = customers.select(email_key().alias("email_key")).distinct()
    eligible = get_first_per_key(candidates, ["email_key"], "row_num").where(
        "name IS NOT NULL"
    )
    eligible = materialize(
        skew_join(eligible, existing_emails, "email_key", "left_anti").drop("email_key")
    )
    identities, _ = assign_row_numbers(
        slice_by_quantiles(eligible, "row_num"), ["row_num"], "place"
    )
    indexed_customers, _ = assign_random_index(
        customers.drop("name", "email"), "customer_id", seed, "identity order"
    )
    return indexed_customers.join(identities, "place").select(
        *CUSTOMERS.columns, F.col("row_num").alias("lookup_row")
    )


def generate_probe_transactions(
    tables: Tables, amounts: Sequence[Decimal | int], run_time: datetime, seed: int
) -> DataFrame:
    """Generate one flagged transaction per amount, on a random account with a known owner and one of their devices.

    Sampling takes the row with the lowest random value, so each selection is a single-scan aggregation.
    """
    accounts = tables.accounts.join(tables.customers, "customer_id", "left_semi")
    candidates = accounts.withColumn(
        "amount", F.explode(F.array(*(F.lit(a).cast(MONEY_TYPE) for a in amounts)))
    )
    candidates = candidates.select(
        "amount",
        "account_id",
        "customer_id",
        draw(seed, "probe account", "amount", "account_id").alias("draw"),
    )
    payers = get_first_per_key(candidates, ["amount"], "draw")
    devices = (
        skew_join(tables.customer_devices, payers, "customer_id")
        .groupBy("amount")
        .agg(
            F.min_by(
                "device_id", draw(seed, "probe device", "amount", "device_id")
            ).alias("device_id")
        )
    )
    return payers.join(devices, "amount", "left").select(
        _generate_id(tables.bank_transactions, f"{seed}:probe", "amount").alias(
            "transaction_id"
        ),
        "account_id",
        "customer_id",
        "device_id",
        "amount",
        F.lit(PROBE_MERCHANT).alias("merchant"),
        F.lit(PROBE_LOCATION).alias("location"),
        timestamp_literal(run_time).alias("timestamp"),
        F.lit(True).alias("is_flagged"),
        F.lit(PROBE_REASON).alias("reason"),
    )
