"""Synthetic test data for a company with five managers. It passes every data quality assertion as of 2024-06-30."""

from __future__ import annotations

SIGNUPS = {
    "m1": "2024-01-30",
    "m2": "2024-02-02",
    "m3": "2024-02-28",
    "m4": "2024-03-01",
    "m5": "2024-06-10",
}
BOARDS = {"b1": "m1", "b2": "m1", "b3": "m2", "b4": "m3", "b5": "m4", "b6": "m4"}
MEMBERS = {
    "b1": ["m1", "r1", "r1", "r2"],
    "b2": ["r1"],
    "b3": ["r3"],
    "b4": ["r4"],
    "b5": ["r2"],
}

ENTRIES = [
    ("e1", "b1", "r1", "draft", "2024-03-31"),
    ("e2", "b1", "r1", "published", "2024-04-01"),
    ("e3", "b2", "r1", "published", "2024-06-16"),
    ("e4", "b1", "m1", "published", "2024-06-30"),
    ("e5", "b3", "r3", "pending_approval", "2024-06-15"),
    ("e6", "b4", "r4", "published", "2024-05-31"),
    ("e7", "b4", "r4", "published", "2024-05-31"),
    ("e8", "b5", "r2", "published", "2024-05-30"),
]

SUBSCRIPTIONS = [
    ("s1", "m1", "pro", "monthly", "active", False, "2024-01-10", "2024-02-10"),
    ("s2", "m1", "pro_plus", "annual", "active", False, "2024-02-10", "2025-02-10"),
    ("s3", "m2", "pro", "annual", "active", False, "2024-01-20", "2025-01-20"),
    ("s4", "m2", "pro_plus", "monthly", "canceled", False, "2024-03-01", "2024-04-01"),
    ("s5", "m2", "pro_plus", "monthly", "expired", False, "2024-04-01", "2024-04-01"),
    ("s6", "m3", "pro_plus", "monthly", "complimentary", True, "2024-02-01", None),
    ("s7", "m3", "pro", "monthly", "active", True, "2024-03-01", "2024-07-01"),
    ("s8", "m4", "pro", "monthly", "canceled", False, "2024-02-15", "2024-03-15"),
]


def to_midnight_timestamp(day: str | None) -> str | None:
    return day and f"{day}T00:00:00+00:00"


def make_entry(
    entry_id: str,
    board_id: str | None,
    employee_id: str | None,
    status: str,
    day: str,
    **overrides: str,
) -> dict:
    row = {
        "id": entry_id,
        "boardId": board_id,
        "employeeId": employee_id,
        "status": status,
        "entryDate": day,
    }
    return (
        row
        | {
            "createdAt": to_midnight_timestamp(day),
            "updatedAt": to_midnight_timestamp(day),
        }
        | overrides
    )


def build_company_rows() -> dict[str, list[dict]]:
    managers = [
        {"id": manager_id, "role": "manager", "createdAt": to_midnight_timestamp(day)}
        for manager_id, day in SIGNUPS.items()
    ]
    reportees = [{"id": f"r{n}", "role": "reportee"} for n in range(1, 5)]
    return {
        "users": [
            user | {"email": f"{user['id']}@example.com"}
            for user in managers + reportees
        ],
        "boards": [
            {"id": board_id, "managerId": manager_id}
            for board_id, manager_id in BOARDS.items()
        ],
        "memberships": [
            {"id": f"{board_id}-{index}", "boardId": board_id, "userId": user_id}
            for board_id, user_ids in MEMBERS.items()
            for index, user_id in enumerate(user_ids)
        ],
        "entries": [make_entry(*values) for values in ENTRIES],
        "announcements": [{"id": "a1", "boardId": "b1", "createdByUserId": "m1"}],
        "announcement_reactions": [
            {"id": "x1", "announcementId": "a1", "userId": "m1", "reaction": "tada"}
        ],
        "subscriptions": [
            {
                "id": subscription_id,
                "user_id": user_id,
                "plan": plan,
                "billing_cycle": billing_cycle,
                "status": status,
                "is_complimentary": str(is_complimentary),
                "created_at": to_midnight_timestamp(created_date),
                "updated_at": to_midnight_timestamp(created_date),
                "current_period_end": to_midnight_timestamp(period_end),
            }
            for subscription_id, user_id, plan, billing_cycle, status, is_complimentary, created_date, period_end in SUBSCRIPTIONS
        ],
        "usage_events": [{"id": "v1", "user_id": "m1", "feature": "ai_summary"}],
        "support_requests": [{"id": "q1", "userId": "r1", "type": "bug"}],
    }
