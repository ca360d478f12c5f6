"""Transaction fraud probability model with reason codes, trained on staff verdicts.

The model is additive in log odds, so a score decomposes exactly into per-reason contributions. To avoid
leakage, no feature uses a flag, a later transaction, or the transaction's own verdict.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.functions.times import epoch_micros, month_start
from ledgerhound.models import logistic
from ledgerhound.operators.graph import count_users_per_device
from ledgerhound.primitives.keyed import (
    filter_join_candidates,
    mark_key_exists,
    skew_join,
    sparse_join,
)
from ledgerhound.primitives.ordered import (
    SALT,
    SLICE,
    UNSALTED,
    with_running_aggregates,
    slice_by_quantiles,
)
from ledgerhound.sources.formats import PARQUET
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import Tables

# SQL feature expressions over ``build_transaction_features`` output, grouped by the reason code shown to staff.
FEATURES = {
    "amount_band": [
        "amount BETWEEN 0 AND 10",
        "amount < 0",
        "amount > 2000",
        "amount > 4000",
        "amount > 8000",
        "amount > 20000",
    ],
    "unusual_amount_for_customer": [
        "least(greatest(size_shift - 1, 0), 4)",
        "least(greatest(-size_shift - 1, 0), 4)",
    ],
    "time_of_day": ["hour(timestamp) < 6", "hour(timestamp) >= 22"],
    "burst_of_payments": ["least(greatest(haste - 3, 0), 6)"],
    "unusual_location_for_customer": ["(history - visits) / (history + 1)"],
    "account_of_someone_else": ["foreign_account"],
    "shared_or_unlinked_device": ["ln(least(coalesce(users, 1), 10))", "NOT is_linked"],
    "customer_profile": [
        "(least(greatest(coalesce(risk_score, 50), 0), 100) - 50) / 25",
        "ln(1 + history)",
    ],
    "merchant_fraud_record": ["merchant_record"],
    "location_fraud_record": ["location_record"],
}
_FEATURE_EXPRESSIONS = [
    (reason, expression) for reason, group in FEATURES.items() for expression in group
]

_PARTY_KEYS = ["customer_id", "account_id", "device_id"]
_TARGET_ENCODED_COLUMNS = ["merchant", "location"]
_PRIOR_LABEL_COUNT = 10

# Each task sorts its partition several times. This many payments (about 150 MB in memory) fit without spilling.
_PAYMENTS_PER_TASK = 400_000


@dataclass(frozen=True)
class FraudModel:
    """Fitted weights, merchant and location fraud lifts (``records``), and training feature means."""

    weights: LogisticRegressionModel
    records: DataFrame
    typical_inputs: list[float]


def build_transaction_features(
    tables: Tables,
    wanted: DataFrame,
    other_transactions: DataFrame | None = None,
    with_parties: bool = True,
    only: str | None = None,
) -> DataFrame:
    """Add point-in-time payment history and customer, account and device features to the ``wanted`` transactions.

    ``size_shift`` compares the log amount with the customer's historical mean. ``haste`` compares the time since
    their last payment with their mean interval. ``visits`` counts their earlier payments at the same location.
    Pass all remaining stored transactions as ``other_transactions``, if available, to avoid an anti join.
    ``only`` names a boolean column of ``wanted``; rows where it is not true are used only as history.
    The result is materialized. Set ``with_parties=False`` to drop the party IDs, which makes it much smaller.
    """
    if other_transactions is None:
        other_transactions = tables.bank_transactions.join(
            wanted.select("transaction_id"), "transaction_id", "left_anti"
        )
    marked = (
        wanted.withColumnRenamed(only, "_wanted")
        if only
        else wanted.withColumn("_wanted", F.lit(True))
    )
    rows = _with_history(marked, other_transactions, _build_reference_rows(tables))
    rows = materialize(
        rows if with_parties else drop_party_keys(rows), **PARQUET.write_options
    )
    resolved = rows.where("_unsettled IS NULL").drop("_unsettled")
    unresolved = rows.where("_unsettled IS NOT NULL")

    party_features = _build_party_features(tables, unresolved.select("_unsettled.*"))
    # Wrap the join keys in a struct for null-safe equality.
    party_features = party_features.withColumn(
        "_unsettled", F.struct(*_PARTY_KEYS)
    ).drop(*_PARTY_KEYS)
    enriched = skew_join(
        unresolved.drop(*party_features.drop("_unsettled").columns),
        party_features,
        "_unsettled",
        "left",
    )
    return resolved.unionByName(
        materialize(enriched.select(*resolved.columns), **PARQUET.write_options)
    )


def _build_reference_rows(tables: Tables) -> DataFrame:
    """Return one row per customer (with ``risk_score``), per account, and per device link (with ``users``)."""
    links = tables.customer_devices
    shared_devices = materialize(count_users_per_device(links).where("users > 1"))
    devices = sparse_join(
        links.select("customer_id", "device_id").dropna(),
        shared_devices,
        ["device_id"],
        "left",
    )
    return (
        tables.customers.select("customer_id", "risk_score")
        .unionByName(
            tables.accounts.select("customer_id", "account_id").dropna(),
            allowMissingColumns=True,
        )
        .unionByName(devices.fillna({"users": 1}), allowMissingColumns=True)
    )


def _with_history(
    marked: DataFrame, other_transactions: DataFrame, reference_rows: DataFrame
) -> DataFrame:
    """Add customer history features to the ``_wanted`` rows. Other rows carry only the aggregation columns.

    The customer's ``reference_rows`` go through the same shuffle, with null timestamps.
    """
    customer_keys = {
        "_customer": F.coalesce("customer_id", F.lit("")),
        "_known": F.isnotnull("customer_id"),
    }
    history_cols = customer_keys | {
        "place": F.coalesce("location", F.lit("")),
        "at": epoch_micros("timestamp"),
        # Use integer thousandths so sums are deterministic regardless of row order.
        "size": F.expr("bigint(1000 * log1p(abs(amount)))"),
        "_spread": F.hash("transaction_id"),
    }
    payload_cols = {
        name: F.when(F.col("_wanted"), F.col(name)) for name in marked.columns
    }
    payments = marked.withColumns(history_cols | payload_cols).unionByName(
        other_transactions.withColumns(history_cols)
        .where("_known")
        .select(*history_cols),
        allowMissingColumns=True,
    )
    keyed_reference = reference_rows.withColumns(
        customer_keys | {"_filed": F.lit(True), SLICE: F.lit(UNSALTED), SALT: F.lit(0)}
    ).where("_known")
    is_payment = F.isnull("_filed").cast("int")
    num_tasks = ceil(payments.count() / _PAYMENTS_PER_TASK)
    sliced = slice_by_quantiles(
        payments, "at", "_spread", per="_customer", min_tasks=num_tasks
    )
    timeline = with_running_aggregates(
        sliced.unionByName(keyed_reference, allowMissingColumns=True),
        list(customer_keys),
        ["at"],
        sums={"history": is_payment, "sizes": F.col("size")},
        maxima={"last_at": F.col("at"), "minus_first_at": -F.col("at")},
        sums_by={"place": {"visits": is_payment}},
        strict=True,
        keep_slices=True,
        min_tasks=num_tasks,
    )
    history_features = {
        "history": "history",
        "size_shift": "(size * history - sizes) / (history + 1) / 1000",
        "haste": "ln(try_divide(at + minus_first_at, history)) - ln(at - last_at)",
        "visits": "visits",
    }
    reference_features = _reference_features([*customer_keys, SLICE, SALT])
    return (
        timeline.where("_wanted OR _filed")
        .withColumns(
            {
                name: F.expr(f"if(_known, {sql}, NULL)")
                for name, sql in history_features.items()
            }
        )
        .withColumn("customer_id", F.expr("if(_known, _customer, NULL)"))
        .withColumns(reference_features)
        .where("_wanted")
        .select(
            *marked.drop("_wanted", *_PARTY_KEYS).columns,
            *history_features,
            *reference_features,
            *_PARTY_KEYS,
        )
    )


def _reference_features(partition_keys: list[str]) -> dict[str, Column]:
    """Return window expressions that derive a payment's party features from the reference rows in its partition.

    A payment is unresolved if its account or device isn't the customer's own, or if the customer is unknown or a
    hot key split across slices. Its party keys are then stored in ``_unsettled`` for a separate lookup.
    """
    by_customer, by_account, by_device = (
        Window.partitionBy(*partition_keys, *key)
        for key in ([], ["account_id"], ["device_id"])
    )
    has_account = F.isnotnull("account_id")
    has_device = F.isnotnull("device_id")
    is_resolved = (
        (
            F.count_if(F.col("_filed") & ~has_account & ~has_device).over(by_customer)
            == 1
        )
        & (~has_account | (F.count("_filed").over(by_account) == 1))
        & (~has_device | (F.count("_filed").over(by_device) == 1))
    )
    return {
        "users": F.max("users").over(by_device),
        "is_linked": has_device,
        "risk_score": F.max("risk_score").over(by_customer),
        "owner_id": F.when(has_account, F.col("customer_id")),
        "foreign_account": F.when(has_account, False),
        "_unsettled": F.when(~is_resolved, F.struct(*_PARTY_KEYS)),
    }


def _build_party_features(tables: Tables, payments: DataFrame) -> DataFrame:
    """Look up features once per distinct combination of customer, account and device."""
    parties = materialize(payments.select(*_PARTY_KEYS).distinct())
    links = filter_join_candidates(tables.customer_devices, parties, ["device_id"])
    customers = filter_join_candidates(tables.customers, parties, ["customer_id"])
    accounts = filter_join_candidates(tables.accounts, parties, ["account_id"])
    parties = skew_join(parties, count_users_per_device(links), "device_id", "left")
    parties = mark_key_exists(parties, links, ["customer_id", "device_id"], "is_linked")
    parties = parties.join(
        customers.select("customer_id", "risk_score"), "customer_id", "left"
    )
    parties = parties.join(
        accounts.selectExpr("account_id", "customer_id AS owner_id"),
        "account_id",
        "left",
    )
    return parties.withColumn(
        "foreign_account", F.col("owner_id") != F.col("customer_id")
    )


def drop_party_keys(features: DataFrame) -> DataFrame:
    """Drop the party ID columns, which account for most of the data size and aren't used by the model."""
    return features.drop(*_PARTY_KEYS, "owner_id")


def compute_fraud_lifts(labelled: DataFrame) -> DataFrame:
    """Return ``dimension, value, lifts``: the log lift in fraud rate for each merchant and location.

    ``lifts`` has one ``month, lift`` entry per month with verdicts, cumulative to the end of that month.
    A transaction uses the latest lift before its own month. Lifts with few verdicts are smoothed towards 0.
    """

    def compute_cumulative_counts(rows: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("month")
        return rows.groupBy(*keys, "month").agg(
            F.sum(F.count_if("is_fraud")).over(window).alias("frauds"),
            F.sum(F.count("*")).over(window).alias("verdicts"),
        )

    with_month = labelled.withColumn("month", month_start("timestamp"))
    base_rates = compute_cumulative_counts(with_month).selectExpr(
        "month", "(frauds + 1) / (verdicts + 2) AS overall"
    )
    lift = f"ln((frauds / overall + {_PRIOR_LABEL_COUNT}) / (verdicts + {_PRIOR_LABEL_COUNT}))"
    return (
        compute_cumulative_counts(
            with_month.unpivot(
                ["month", "is_fraud"], _TARGET_ENCODED_COLUMNS, "dimension", "value"
            ),
            "dimension",
            "value",
        )
        .join(base_rates, "month")
        .groupBy("dimension", "value")
        .agg(
            F.expr(f"sort_array(collect_list(struct(month, {lift} AS lift))) AS lifts")
        )
    )


def train(labelled: DataFrame, records: DataFrame) -> FraudModel:
    """Fit the model on transaction features labelled with ``is_fraud``."""
    examples = materialize(
        _with_feature_array(labelled, records).selectExpr("inputs", "is_fraud AS label")
    )
    num_features = len(_FEATURE_EXPRESSIONS)
    feature_means = examples.select(
        logistic.feature_array(f"avg(inputs[{i}])" for i in range(num_features))
    ).first()[0]
    return FraudModel(logistic.fit(examples, num_features), records, feature_means)


def score(model: FraudModel, features: DataFrame) -> DataFrame:
    """Add the ``inputs`` array and predicted ``fraud_probability`` to each row of transaction features."""
    scored = logistic.with_log_odds(
        model.weights, _with_feature_array(features, model.records)
    )
    return scored.withColumn(
        "fraud_probability", F.expr("round(1 / (1 + exp(-log_odds)), 6)")
    )


def explain(model: FraudModel, scored: DataFrame, top: int = 3) -> DataFrame:
    """Return the ``top`` reasons per transaction, ranked by absolute contribution relative to the training mean.

    ``contribution`` is in log odds: positive values raise the fraud probability and negative values lower it.
    """
    terms: dict[str, list[str]] = {reason: [] for reason in FEATURES}
    weights = model.weights.coefficients.toArray().tolist()
    for i, ((reason, _), weight, mean) in enumerate(
        zip(_FEATURE_EXPRESSIONS, weights, model.typical_inputs)
    ):
        terms[reason].append(f"double('{weight}') * (inputs[{i}] - double('{mean}'))")
    contributions = [
        f"round({' + '.join(group)}, 6) AS {reason}" for reason, group in terms.items()
    ]
    reason_structs = ", ".join(
        f"struct(-abs({r}) AS size, '{r}' AS reason, {r} AS contribution)"
        for r in FEATURES
    )
    base_cols = ["transaction_id", "fraud_probability"]
    return (
        scored.selectExpr(*base_cols, *contributions)
        .selectExpr(
            *base_cols,
            f"posexplode(slice(sort_array(array({reason_structs})), 1, {top:d}))",
        )
        .selectExpr(*base_cols, "pos + 1 AS rank", "col.reason", "col.contribution")
    )


def _with_feature_array(features: DataFrame, records: DataFrame) -> DataFrame:
    earlier_lifts = F.filter(
        "lifts", lambda entry: entry.month < month_start("timestamp")
    )
    rows = features
    latest_lift = F.try_element_at(earlier_lifts, F.lit(-1)).lift
    for name in _TARGET_ENCODED_COLUMNS:
        lifts = records.where(F.col("dimension") == name).selectExpr(
            f"value AS {name}", "lifts"
        )
        rows = (
            rows.join(lifts, name, "left")
            .withColumn(f"{name}_record", latest_lift)
            .drop("lifts")
        )
    return rows.select(
        *features.columns,
        logistic.feature_array(sql for _, sql in _FEATURE_EXPRESSIONS).alias("inputs"),
    )
