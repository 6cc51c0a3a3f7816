"""Definitions of the nine operational source tables: columns, data types and staging column names."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import DateType, StringType, StructField, StructType

TEXT = "string"
DATE = "date"
INSTANT = "timestamp"
FLAG = "boolean"


@dataclass(frozen=True)
class SourceTable:
    """Definition of an operational source table. Rows with the same `id` are exact duplicates."""

    name: str
    key: str
    """The name of the `id` column in staging."""
    changed_at: str
    """The column holding each row's last-modified timestamp."""
    columns: Mapping[str, str]
    """Source column names, in order, mapped to their staging data types."""
    renames: Mapping[str, str] = field(default_factory=dict)
    """Overrides for staging names that differ from the snake_case source name."""

    def staged_name(self, column: str) -> str:
        """Return the name of a source column in staging and downstream layers."""
        snake_case = re.sub("(?=[A-Z])", "_", column).lower()
        return self.key if column == "id" else self.renames.get(column, snake_case)

    @property
    def typed_columns(self) -> dict[str, str]:
        """The non-string columns that staging parses, mapped to their data types."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if data_type != TEXT
        }

    @property
    def raw_schema(self) -> StructType:
        """The schema of a full extract, in which every column is a string."""
        return StructType([StructField(name, StringType()) for name in self.columns])

    @property
    def change_schema(self) -> StructType:
        """The schema of a daily incremental extract of inserted and updated rows."""
        return self.raw_schema.add("extract_date", DateType())


USERS = SourceTable(
    "users",
    key="user_id",
    changed_at="updatedAt",
    columns={
        "id": TEXT,
        "authUserId": TEXT,
        "fullName": TEXT,
        "email": TEXT,
        "role": TEXT,
        "orgName": TEXT,
        "jobTitle": TEXT,
        "linkedinUrl": TEXT,
        "birthday": DATE,
        "createdAt": INSTANT,
        "updatedAt": INSTANT,
    },
    renames={"linkedinUrl": "linkedin_profile_url"},
)

BOARDS = SourceTable(
    "boards",
    key="board_id",
    changed_at="updatedAt",
    columns={
        "id": TEXT,
        "managerId": TEXT,
        "name": TEXT,
        "description": TEXT,
        "inviteCode": TEXT,
        "inviteCodeExpiresAt": INSTANT,
        "reviewDate": TEXT,
        "createdAt": INSTANT,
        "updatedAt": INSTANT,
    },
)

MEMBERSHIPS = SourceTable(
    "memberships",
    key="membership_id",
    changed_at="joinedAt",
    columns={"id": TEXT, "boardId": TEXT, "userId": TEXT, "joinedAt": INSTANT},
)

ENTRIES = SourceTable(
    "entries",
    key="entry_id",
    changed_at="updatedAt",
    columns={
        "id": TEXT,
        "boardId": TEXT,
        "employeeId": TEXT,
        "createdByUserId": TEXT,
        "visibility": TEXT,
        "category": TEXT,
        "title": TEXT,
        "description": TEXT,
        "entryDate": DATE,
        "status": TEXT,
        "certificationUrl": TEXT,
        "goalTag": TEXT,
        "managerNote": TEXT,
        "createdAt": INSTANT,
        "updatedAt": INSTANT,
    },
)

ANNOUNCEMENTS = SourceTable(
    "announcements",
    key="announcement_id",
    changed_at="updatedAt",
    columns={
        "id": TEXT,
        "boardId": TEXT,
        "createdByUserId": TEXT,
        "title": TEXT,
        "message": TEXT,
        "createdAt": INSTANT,
        "updatedAt": INSTANT,
    },
)

ANNOUNCEMENT_REACTIONS = SourceTable(
    "announcement_reactions",
    key="reaction_id",
    changed_at="createdAt",
    columns={
        "id": TEXT,
        "announcementId": TEXT,
        "userId": TEXT,
        "reaction": TEXT,
        "createdAt": INSTANT,
    },
)

SUBSCRIPTIONS = SourceTable(
    "subscriptions",
    key="subscription_id",
    changed_at="updated_at",
    columns={
        "id": TEXT,
        "user_id": TEXT,
        "dodo_customer_id": TEXT,
        "dodo_subscription_id": TEXT,
        "plan": TEXT,
        "billing_cycle": TEXT,
        "status": TEXT,
        "current_period_end": INSTANT,
        "is_complimentary": FLAG,
        "created_at": INSTANT,
        "updated_at": INSTANT,
    },
)

USAGE_EVENTS = SourceTable(
    "usage_events",
    key="usage_event_id",
    changed_at="created_at",
    columns={"id": TEXT, "user_id": TEXT, "feature": TEXT, "created_at": INSTANT},
)

SUPPORT_REQUESTS = SourceTable(
    "support_requests",
    key="support_request_id",
    changed_at="createdAt",
    columns={
        "id": TEXT,
        "userId": TEXT,
        "type": TEXT,
        "message": TEXT,
        "createdAt": INSTANT,
    },
    renames={"type": "request_type"},
)

# In load order.
SOURCE_TABLES = {
    table.name: table
    for table in (
        USERS,
        BOARDS,
        MEMBERSHIPS,
        ENTRIES,
        ANNOUNCEMENTS,
        ANNOUNCEMENT_REACTIONS,
        SUBSCRIPTIONS,
        USAGE_EVENTS,
        SUPPORT_REQUESTS,
    )
}

# The manually maintained price list is also an input, but does not come from the operational database.
PRICING_TABLE = "plan_pricing"
