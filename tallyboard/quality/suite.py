"""The assertion suite for all models, shared by builds, quality reports and the quarantine."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from tallyboard.models.codes import (
    ENTRY_STATUSES,
    PLANS,
    REACTIONS,
    ROLES,
    SUBSCRIPTION_STATUSES,
    VISIBILITIES,
)
from tallyboard.models.managers import HEALTH_STATUSES
from tallyboard.models.subscriptions import TRANSITIONS
from tallyboard.quality.assertions import (
    Assertion,
    accepted_values,
    not_null,
    relationship,
    unique,
)

USER_REFERENCE = ("stg_users", "user_id")
BOARD_REFERENCE = ("stg_boards", "board_id")
MANAGER_REFERENCE = ("dim_managers", "manager_id")
TEAM_REFERENCE = ("dim_teams", "board_id")


def declare_assertions(
    model: str,
    key: str,
    required: Sequence[str] = (),
    accepted: Mapping[str, Sequence[str]] | None = None,
    points_to: Mapping[str, tuple[str, str]] | None = None,
) -> list[Assertion]:
    """Build the assertions for one model. Its `key` must be unique and non-null."""
    return [
        unique(model, key),
        *(not_null(model, column, key) for column in (key, *required)),
        *(
            accepted_values(model, column, values)
            for column, values in (accepted or {}).items()
        ),
        *(
            relationship(model, column, *parent)
            for column, parent in (points_to or {}).items()
        ),
    ]


# Catches incorrect prices that result in negative MRR.
MRR_NEVER_NEGATIVE = Assertion(
    "fct_subscriptions",
    "mrr_amount",
    "mrr_never_negative",
    counted="mrr_amount < 0",
    value="subscription_id",
)

# Catches join fan-out in the health mart, which shows up as more active managers than total managers.
ACTIVE_LTE_TOTAL = Assertion(
    "mart_manager_health",
    "health_status",
    "active_lte_total",
    counted="health_status != 'churning'",
    value="NULL",
    violated="rows > parent_rows",
    failures="1",
    parent="dim_managers",
)

ASSERTION_SUITE = (
    *declare_assertions("stg_users", "user_id", accepted={"role": ROLES}),
    *declare_assertions("stg_boards", "board_id"),
    *declare_assertions(
        "stg_memberships",
        "membership_id",
        required=["board_id", "user_id"],
        points_to={"board_id": BOARD_REFERENCE, "user_id": USER_REFERENCE},
    ),
    *declare_assertions(
        "stg_entries",
        "entry_id",
        required=["board_id"],
        accepted={"visibility": VISIBILITIES},
        points_to={"board_id": BOARD_REFERENCE},
    ),
    *declare_assertions(
        "stg_announcements",
        "announcement_id",
        required=["board_id"],
        points_to={"board_id": BOARD_REFERENCE},
    ),
    *declare_assertions(
        "stg_announcement_reactions", "reaction_id", accepted={"reaction": REACTIONS}
    ),
    *declare_assertions(
        "stg_subscriptions",
        "subscription_id",
        required=["user_id"],
        accepted={"plan": PLANS, "status": SUBSCRIPTION_STATUSES},
        points_to={"user_id": USER_REFERENCE},
    ),
    *declare_assertions("stg_usage_events", "usage_event_id"),
    *declare_assertions("stg_support_requests", "support_request_id"),
    *declare_assertions(
        "plan_pricing",
        "plan",
        required=["monthly_price", "annual_price"],
        accepted={"plan": PLANS},
    ),
    *declare_assertions("time_spine", "date_day"),
    *declare_assertions("int_board_team_size", "board_id", required=["team_size"]),
    *declare_assertions(
        "int_entries_enriched", "entry_id", required=["is_self_entry", "is_first_entry"]
    ),
    *declare_assertions(
        "int_subscriptions_current", "user_id", required=["is_paying", "mrr_amount"]
    ),
    *declare_assertions(
        "dim_managers",
        "manager_id",
        required=[
            "current_plan",
            "is_paying",
            "team_size",
            "is_activated",
            "entry_count",
        ],
        accepted={"current_plan": PLANS},
        points_to={"manager_id": USER_REFERENCE},
    ),
    *declare_assertions(
        "dim_teams",
        "board_id",
        required=["manager_id", "team_size", "manager_plan"],
        accepted={"manager_plan": PLANS},
        points_to={"manager_id": MANAGER_REFERENCE},
    ),
    *declare_assertions(
        "fct_entries",
        "entry_id",
        required=["board_id", "status", "is_self_entry", "is_first_entry"],
        accepted={"status": ENTRY_STATUSES, "visibility": VISIBILITIES},
        points_to={"board_id": TEAM_REFERENCE},
    ),
    *declare_assertions(
        "fct_subscriptions",
        "subscription_id",
        required=["user_id", "status", "mrr_amount", "transition_type"],
        accepted={
            "plan": PLANS,
            "status": SUBSCRIPTION_STATUSES,
            "transition_type": TRANSITIONS,
        },
        points_to={"user_id": USER_REFERENCE},
    ),
    *declare_assertions(
        "mart_manager_health",
        "manager_id",
        required=["entries_30d", "team_size", "health_status"],
        accepted={"health_status": HEALTH_STATUSES},
        points_to={"manager_id": MANAGER_REFERENCE},
    ),
    MRR_NEVER_NEGATIVE,
    ACTIVE_LTE_TOTAL,
)


def get_assertions_by_check(*checks: str) -> list[Assertion]:
    """Return the suite's assertions with the given check types, such as "unique"."""
    return [assertion for assertion in ASSERTION_SUITE if assertion.check in checks]
