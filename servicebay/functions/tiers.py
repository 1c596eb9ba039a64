"""Labels and thresholds that map scores to value tiers, risk tiers and churn predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Value tiers, and the lifetime-value score quantiles used as upper bounds for the first two.
LOW_VALUE, MEDIUM_VALUE, HIGH_VALUE = VALUE_TIERS = (
    "Low value",
    "Medium value",
    "High value",
)
VALUE_TIER_QUANTILES = (0.5, 0.8)

# Risk tiers, and the churn probabilities used as upper bounds for the first two.
RISK_TIERS = ("Low risk", "Medium risk", "High risk")
RISK_TIER_EDGES = (0.4, 0.7)

# Probabilities above this threshold are classified as churn.
CHURN_THRESHOLD = 0.5


def _assign_tier(score: Column, edges: tuple, labels: tuple[str, str, str]) -> Column:
    (lower, upper), (low, medium, high) = edges, labels
    return (
        when(score <= lower, low).when(score <= upper, medium).when(score > upper, high)
    )


def value_tier(
    score: Column, lower_edge: Column | float, upper_edge: Column | float
) -> Column:
    """Return the value tier for a score. A score exactly on a boundary is assigned to the lower tier."""
    return _assign_tier(score, (lower_edge, upper_edge), VALUE_TIERS)


def risk_tier(
    probability: Column, edges: tuple[float, float] = RISK_TIER_EDGES
) -> Column:
    """Return the risk tier for a churn probability. Exactly 0 means no risk and returns null."""
    return when(
        (probability > 0) & (probability <= 1),
        _assign_tier(probability, edges, RISK_TIERS),
    )


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability exceeds ``CHURN_THRESHOLD``, otherwise 0."""
    return (probability > CHURN_THRESHOLD).cast("int")
