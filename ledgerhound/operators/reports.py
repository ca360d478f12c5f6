"""Standard reports over the stored tables.

Four reports are also published as views. They are written as Spark SQL templates with table name placeholders,
so that the DataFrame function and the view share one definition.
"""

from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.tiers import risk_level_sql
from ledgerhound.functions.times import SUNDAY, calendar_week_sql
from ledgerhound.primitives.keyed import filter_join_candidates
from ledgerhound.sources.tables import Tables

_FLAGGED_TRANSACTIONS_SUMMARY_SQL = """
    SELECT transaction_id, payment.customer_id, payer.name AS customer_name, payer.email, payer.risk_score,
           account_id, account.account_type, device_id, amount, merchant, location, `timestamp`, reason,
           alert.severity, alert.created_at AS alert_created_at
    FROM (SELECT * FROM {bank_transactions} WHERE is_flagged) AS payment
    JOIN {customers} AS payer USING (customer_id)
    JOIN {accounts} AS account USING (account_id)
    LEFT JOIN {fraud_alerts} AS alert USING (transaction_id)
"""

_RISK_SCORE_BUCKETS_SQL = f"SELECT {risk_level_sql()} AS risk_level, count(*) AS customer_count FROM {{customers}} GROUP BY ALL"

_HEATMAP_SQL = """
    SELECT merchant, location, count(*) AS flagged_count FROM {bank_transactions} WHERE is_flagged GROUP BY ALL
"""


def _build_alerts_per_week_sql(week_start: int = SUNDAY) -> str:
    return f"""
        SELECT year(created_at) AS year, {calendar_week_sql("created_at", week_start)} AS week,
               count(*) AS total_alerts
        FROM {{fraud_alerts}} GROUP BY ALL
    """


# SQL templates of the four published reports, keyed by view name.
VIEWS = {
    "vi_flagged_transactions_summary": _FLAGGED_TRANSACTIONS_SUMMARY_SQL,
    "vi_alerts_per_week": _build_alerts_per_week_sql(),
    "vi_risk_score_buckets": _RISK_SCORE_BUCKETS_SQL,
    "vi_suspicious_activity_heatmap": _HEATMAP_SQL,
}


def _run_sql_template(template: str, tables: Tables) -> DataFrame:
    dataframes = {
        name: tables[name] for _, name, _, _ in Formatter().parse(template) if name
    }
    return next(iter(dataframes.values())).sparkSession.sql(template, **dataframes)


def summarize_flagged_transactions(tables: Tables) -> DataFrame:
    """Return flagged transactions with a known payer and account: one row per alert, or one if there is none."""
    return _run_sql_template(_FLAGGED_TRANSACTIONS_SUMMARY_SQL, tables)


def count_alerts_per_week(tables: Tables, week_start: int = SUNDAY) -> DataFrame:
    """Count alerts per calendar year and week. Weeks never span two years, and undated alerts form one group."""
    return _run_sql_template(_build_alerts_per_week_sql(week_start), tables)


def count_customers_by_risk_level(tables: Tables) -> DataFrame:
    """Count customers per risk level."""
    return _run_sql_template(_RISK_SCORE_BUCKETS_SQL, tables)


def build_suspicious_activity_heatmap(tables: Tables) -> DataFrame:
    """Count flagged transactions per merchant and location. Nulls form their own group in both columns."""
    return _run_sql_template(_HEATMAP_SQL, tables)


def register_views(tables: Tables) -> None:
    """Register the four reports as session-scoped temporary views over the current table snapshots."""
    for name, template in VIEWS.items():
        _run_sql_template(template, tables).createOrReplaceTempView(name)


def get_alert_details(
    alerts: DataFrame, transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join each alert to its transaction and payer, sorted newest first. All columns of ``alerts`` are kept."""
    payments = transactions.select(
        "transaction_id", "customer_id", "amount", "timestamp"
    )
    payers = customers.selectExpr(
        "customer_id", "name AS customer_name", "email AS customer_email"
    )
    return (
        alerts.join(
            filter_join_candidates(payments, alerts, ["transaction_id"]),
            "transaction_id",
        )
        .join(payers, "customer_id")
        .select(*alerts.columns, *payers.columns, "amount", "timestamp")
        .transform(newest_first)
    )


def newest_first(alerts: DataFrame) -> DataFrame:
    """Sort alerts newest first. A run's alerts share one timestamp, so also sort by id to avoid partition skew."""
    return alerts.orderBy(F.desc_nulls_last("created_at"), "alert_id")
