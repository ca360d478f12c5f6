"""Compare the detection rules by how many transactions each would send for review and how many are fraud.

Run separately, the ten rules would each scan and sort the transactions. Here they share that work: one set of
windows for the short lookbacks, one for customer history, and a single pass for all per-key aggregates.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.text import normalize_text
from ledgerhound.functions.tiers import is_high_amount
from ledgerhound.functions.times import epoch_micros, to_micros
from ledgerhound.operators import behaviour as rules
from ledgerhound.operators.trends import get_latest_verdicts
from ledgerhound.primitives.keyed import mark_key_exists, union_all
from ledgerhound.primitives.ordered import with_running_aggregates, slice_by_quantiles
from ledgerhound.primitives.timeline import LookbackWindow
from ledgerhound.sources.scratch import materialize

AMOUNT_RULE = "high_amount"

_OUTPUT_COLUMNS = ["transaction_id", "customer_id", "amount", "timestamp"]


def find_rule_hits(transactions: DataFrame) -> DataFrame:
    """Return ``transaction_id, customer_id, amount, timestamp, rules`` for each transaction that matches a rule."""
    duplicates = rules.duplicate_charges(transactions, keeping=["customer_id"])
    hits = [
        _find_recent_activity_hits(transactions),
        _find_history_hits(transactions),
        _evaluate_rules(duplicates, {"duplicate_charge": F.lit(True)}),
    ]
    # A rule matches a transaction at most once, so the collected list is bounded by the number of rules.
    return (
        union_all(hits)
        .groupBy(*_OUTPUT_COLUMNS)
        .agg(F.sort_array(F.collect_list("rule")).alias("rules"))
    )


def _evaluate_rules(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    matched_rules = F.array_compact(
        F.array(*(F.when(condition, rule) for rule, condition in conditions.items()))
    )
    return df.select(*_OUTPUT_COLUMNS, F.explode(matched_rules).alias("rule"))


def _find_recent_activity_hits(transactions: DataFrame) -> DataFrame:
    max_span = max(rules.VELOCITY_SPAN, rules.TRIAL_SPAN, rules.TRAVEL_SPAN)
    payments = rules.customer_timeline(transactions).withColumn(
        "place", normalize_text("location")
    )
    lookback = LookbackWindow(payments, ["customer_id"], "at", to_micros(max_span))
    amount = F.col("amount")
    features = {
        "payments": lookback.total(F.lit(1), to_micros(rules.VELOCITY_SPAN)),
        "trials": lookback.total(
            amount.between(0, rules.TRIAL_LIMIT).cast("int"),
            to_micros(rules.TRIAL_SPAN),
        ),
        "previous": lookback.previous(
            F.when(F.isnotnull("place"), F.struct("at", "place")), "transaction_id"
        ),
    }
    conditions = {
        "velocity": F.col("payments") >= rules.VELOCITY_COUNT,
        "card_testing": (amount > rules.STRIKE_ABOVE)
        & (F.col("trials") >= rules.TRIALS),
        "location_mismatch": F.expr(
            f"place != previous.place AND at - previous.at <= {to_micros(rules.TRAVEL_SPAN)}"
        ),
    }
    return _evaluate_rules(lookback.rows_with(features), conditions)


def _find_history_hits(transactions: DataFrame) -> DataFrame:
    # Running aggregates exclude a row's own timestamp, so count a split payment candidate one microsecond early.
    event_offsets = [(0, 0), (-1, 1), (to_micros(rules.SPLIT_SPAN), -1)]
    event_array = F.array(
        *(
            F.expr(f"struct(at + {offset} AS at, {delta} AS step)")
            for offset, delta in event_offsets
        )
    )
    events = transactions.withColumn("at", epoch_micros("timestamp")).select(
        *transactions.columns,
        # A payment with a null customer_id gets its own partition key.
        F.expr("coalesce('c' || customer_id, 't' || transaction_id) AS payer"),
        F.inline(
            F.slice(
                event_array,
                1,
                F.when(rules.is_split_payment_candidate(), 3).otherwise(1),
            )
        ),
    )
    events = events.withColumn("amount", F.expr("if(step = 0, amount, NULL)"))
    sums = {
        "earlier": F.expr("int(step = 0)"),
        "pieces": F.col("step"),
        **rules.spending_moments(),
    }
    sliced = slice_by_quantiles(events, "at", "transaction_id", per="payer")
    history = with_running_aggregates(sliced, ["payer"], ["at"], sums=sums, strict=True)

    is_high = is_high_amount()
    is_outlier = F.col("z_score") > rules.OUTLIER_Z_SCORE
    is_split = rules.is_split_payment_candidate() & (
        F.col("pieces") >= rules.SPLIT_PIECES
    )
    conditions = {
        AMOUNT_RULE: is_high,
        "amount_outlier": is_outlier,
        "split_payment": is_split,
        "new_device": is_high & F.col("is_first_use") & (F.col("earlier") > 0),
        "dormant_account": is_high & F.col("ends_a_pause"),
        "flagged_location": is_high & F.col("in_hot_spot"),
    }
    return _evaluate_rules(
        _with_context(
            rules.with_z_score(history).where(is_high | is_outlier | is_split),
            transactions,
        ),
        conditions,
    )


def _with_context(candidates: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``is_first_use`` (new device), ``ends_a_pause`` (reactivation) and ``in_hot_spot`` (high-risk location)."""
    device_keys, account_keys, location_keys = grouping_sets = [
        ["customer_id", "device_id"],
        ["account_id", "block"],
        ["location"],
    ]
    agg_exprs = [
        "min(timestamp) first",
        "max(timestamp) last",
        "count(*) rows",
        "count_if(is_flagged) flagged",
    ]
    grouped = transactions.select("*", rules.dormancy_time_bucket()).groupingSets(
        grouping_sets, *device_keys, *account_keys, *location_keys
    )
    summary = materialize(grouped.agg(*map(F.expr, agg_exprs)))
    devices, accounts, locations = (
        summary.dropna(subset=grouping_set) for grouping_set in grouping_sets
    )
    flag_lookups = {
        "is_first_use": (
            devices.withColumnRenamed("first", "timestamp"),
            [*device_keys, "timestamp"],
        ),
        "ends_a_pause": (
            rules.find_reactivations(accounts),
            ["account_id", "timestamp"],
        ),
        "in_hot_spot": (rules.filter_high_risk_locations(locations), location_keys),
    }
    for flag, (lookup, join_keys) in flag_lookups.items():
        candidates = mark_key_exists(candidates, lookup, join_keys, flag)
    return candidates


def build_rule_scorecard(hits: DataFrame, reviews: DataFrame) -> DataFrame:
    """Summarize review verdicts for each rule with hits, including confirmed fraud that the amount rule misses."""
    labeled_hits = hits.join(
        get_latest_verdicts(reviews), "transaction_id", "left"
    ).withColumn("rule", F.explode("rules"))
    return labeled_hits.groupBy("rule").agg(
        F.count("*").alias("hit_count"),
        F.count_if("is_fraud").alias("caught"),
        F.count_if(~F.col("is_fraud")).alias("false_alarms"),
        F.count_if(F.col("is_fraud") & ~F.array_contains("rules", AMOUNT_RULE)).alias(
            "caught_beyond_amount_rule"
        ),
        F.avg(F.col("is_fraud").cast("int")).alias("precision"),
    )


def build_review_queue(hits: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return hits without a verdict, sorted by rule count and then amount, both descending."""
    return (
        hits.join(get_latest_verdicts(reviews), "transaction_id", "left_anti")
        .select(
            *_OUTPUT_COLUMNS,
            F.size("rules").alias("rule_count"),
            F.array_join("rules", ",").alias("rules"),
        )
        .orderBy(F.desc("rule_count"), F.desc("amount"), "transaction_id")
    )
