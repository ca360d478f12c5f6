"""The bank's alerting policy: amount thresholds and the labels and messages written to stored rows."""

from dataclasses import dataclass
from decimal import Decimal

# Alert severities, from lowest to highest.
MODERATE, HIGH, CRITICAL = SEVERITIES = ("Moderate", "High", "Critical")

# An alert's description is built as prefix + transaction amount + suffix.
DESCRIPTION_PREFIX = "Transaction of $"
DESCRIPTION_SUFFIX = " flagged for review"

# The description and severity of the alerts raised by the two location rules.
LOCATION_MISMATCH = ("Location mismatch", MODERATE)
FLAGGED_LOCATION = ("High amount + flagged location", CRITICAL)

# The reasons stored with a flagged transaction.
REASON_ON_INSERT = "High amount"
REASON_ON_DETECTION = "Flagged due to high transaction amount"

# Inclusive lower and upper bounds of a medium customer risk score.
MEDIUM_RISK_SCORES = (50, 75)


@dataclass(frozen=True)
class Thresholds:
    """Amounts a transaction must strictly exceed to trigger an alert, be rated High and be rated Critical."""

    alert: Decimal | int = 4000
    high: Decimal | int = 6000
    critical: Decimal | int = 8000

    def __post_init__(self) -> None:
        if self.high > self.critical:
            raise ValueError(
                f"High starts at {self.high}, beyond Critical at {self.critical}"
            )


THRESHOLDS = Thresholds()
