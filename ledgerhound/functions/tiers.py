"""Column expressions that implement the alerting policy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerhound import policy
from ledgerhound.policy import THRESHOLDS, Thresholds
from ledgerhound.schema import MONEY_TYPE, MONEY_TOTAL_TYPE


def is_high_amount(thresholds: Thresholds = THRESHOLDS) -> Column:
    """Check whether ``amount`` exceeds the alert threshold."""
    return F.col("amount") > thresholds.alert


def severity_of_amount(thresholds: Thresholds = THRESHOLDS) -> Column:
    """Return the severity tier for ``amount``. An amount equal to a threshold falls in the lower tier."""
    amount = F.col("amount")
    return (
        F.when(amount > thresholds.critical, policy.CRITICAL)
        .when(amount > thresholds.high, policy.HIGH)
        .otherwise(policy.MODERATE)
    )


def alert_description() -> Column:
    """Build the alert description from ``amount``."""
    amount = F.col("amount").cast(MONEY_TYPE).cast("string")
    return F.concat(
        F.lit(policy.DESCRIPTION_PREFIX), amount, F.lit(policy.DESCRIPTION_SUFFIX)
    )


def described_amount() -> Column:
    """Extract the amount from ``description``, or return null if it does not match the standard format."""
    pattern = rf"\A\Q{policy.DESCRIPTION_PREFIX}\E([0-9]{{1,10}}\.[0-9]{{2}})\Q{policy.DESCRIPTION_SUFFIX}\E\z"
    return F.regexp_extract("description", pattern, 1).try_cast(MONEY_TYPE)


def risk_level_sql(score_column: str = "risk_score") -> str:
    """Return SQL that maps a risk score to a risk level. A null score is treated as high risk."""
    medium_min, medium_max = policy.MEDIUM_RISK_SCORES
    return (
        f"CASE WHEN {score_column} < {medium_min} THEN 'Low Risk' "
        f"WHEN {score_column} <= {medium_max} THEN 'Medium Risk' ELSE 'High Risk' END"
    )


def risk_level(score_column: str = "risk_score") -> Column:
    """Return the risk level for the score in ``score_column``."""
    return F.expr(risk_level_sql(score_column))


def as_money_total(amount: Column | str) -> Column:
    """Cast a monetary total to the type used in reports, replacing null with 0.00."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def money_sum(amount: Column | str = "amount") -> Column:
    """Return an aggregate expression for the exact sum of monetary amounts."""
    return as_money_total(F.sum(amount))
