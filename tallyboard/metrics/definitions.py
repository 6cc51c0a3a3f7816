"""Metric definitions, their source marts and the dimensions they can be sliced by."""

from __future__ import annotations

from dataclasses import dataclass

from tallyboard.functions.numbers import MONEY
from tallyboard.models.entries import IS_PUBLISHED


@dataclass(frozen=True)
class Mart:
    """A mart that metrics are computed from. It has one row per key, so row counts equal distinct key counts."""

    name: str
    time: str
    """The time dimension column."""
    manager: str
    """The join key to the manager dimensions."""
    dimensions: tuple[str, ...]


MANAGERS_MART = Mart(
    "dim_managers",
    "signup_date",
    "manager_id",
    ("current_plan", "is_paying", "is_activated"),
)
ENTRIES_MART = Mart(
    "fct_entries",
    "entry_date",
    "manager_id",
    ("category", "status", "is_self_entry", "is_first_entry"),
)
SUBSCRIPTIONS_MART = Mart(
    "fct_subscriptions",
    "current_period_end",
    "user_id",
    ("plan", "billing_cycle", "status", "transition_type"),
)


@dataclass(frozen=True)
class SumMetric:
    """The sum of a SQL expression over a mart's rows."""

    description: str
    mart: Mart
    amount: str
    type: str = "bigint"


@dataclass(frozen=True)
class CumulativeMetric:
    """A period-to-date running total that resets at the start of each `grain` period."""

    description: str
    total: str
    grain: str


@dataclass(frozen=True)
class RatioMetric:
    """The ratio of two sum metrics, computed after aggregation; null if the denominator is zero or missing."""

    description: str
    numerator: str
    denominator: str


def count(description: str, mart: Mart, where: str = "true") -> SumMetric:
    """Build a metric that counts the mart's rows matching a SQL condition."""
    return SumMetric(description, mart, f"if({where}, 1L, 0L)")


METRICS: dict[str, SumMetric | CumulativeMetric | RatioMetric] = {
    "total_managers": count(
        "Managers; per period, those who signed up in it", MANAGERS_MART
    ),
    "new_managers_mtd": CumulativeMetric(
        "Sign-ups since the first of the month", "total_managers", "month"
    ),
    "active_managers": count(
        "Managers whose team has ever published an entry", MANAGERS_MART, "is_activated"
    ),
    "paying_managers": count(
        "Managers who are billed for a paid plan", MANAGERS_MART, "is_paying"
    ),
    "total_team_size_metric": SumMetric(
        "Team members over all managers' boards", MANAGERS_MART, "team_size"
    ),
    "avg_team_size": RatioMetric(
        "Team members per manager", "total_team_size_metric", "total_managers"
    ),
    "conversion_rate": RatioMetric(
        "Share of managers who pay", "paying_managers", "total_managers"
    ),
    "total_entry_count": count(
        "Entries, including those of managers about themselves", ENTRIES_MART
    ),
    "team_entries": count(
        "Entries about anyone but the board's manager",
        ENTRIES_MART,
        "NOT is_self_entry",
    ),
    "published_entries": count(
        "Published team entries", ENTRIES_MART, f"NOT is_self_entry AND {IS_PUBLISHED}"
    ),
    "feature_adoption": count(
        "People, managers too, who published a first entry",
        ENTRIES_MART,
        "is_first_entry",
    ),
    "entries_per_manager": RatioMetric(
        "Team entries per manager", "team_entries", "total_managers"
    ),
    "team_adoption_rate": RatioMetric(
        "Published team entries per manager", "published_entries", "total_managers"
    ),
    "mrr": SumMetric(
        "Recurring revenue of all billed records, not only current ones",
        SUBSCRIPTIONS_MART,
        "mrr_amount",
        MONEY,
    ),
    "new_subscriptions": count(
        "Subscribers' first records", SUBSCRIPTIONS_MART, "transition_type = 'new'"
    ),
    "churn_count_metric": count(
        "Records that end a subscription",
        SUBSCRIPTIONS_MART,
        "transition_type = 'churn'",
    ),
    "churn_rate": RatioMetric(
        "Churn events per new subscription", "churn_count_metric", "new_subscriptions"
    ),
}
