"""Generate small synthetic extracts that consist mostly of edge cases.

Values are sampled from short lists, so ties, duplicates, nulls, orphaned foreign keys, cycles and
period boundaries occur frequently.
"""

from __future__ import annotations

import random
import uuid
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyboard.sources.changes import CHANGE_TABLES, DELETIONS_TABLE
from tallyboard.sources.tables import DATE, FLAG, INSTANT, SOURCE_TABLES

TABLE_SIZES = {
    "users": 70,
    "boards": 40,
    "memberships": 110,
    "entries": 600,
    "announcements": 30,
    "announcement_reactions": 200,
    "subscriptions": 260,
    "usage_events": 500,
    "support_requests": 250,
}

FOREIGN_KEY_TABLES = {
    "managerId": "users",
    "userId": "users",
    "user_id": "users",
    "employeeId": "users",
    "createdByUserId": "users",
    "boardId": "boards",
    "announcementId": "announcements",
}

CATEGORICAL_VALUES = {
    "role": ["manager", "manager", "manager", "reportee", "reportee", "Manager"],
    "email": [
        "seed.a@example.com",
        "Seed.a@example.com",
        "seed.a@example.com ",
        "seedxa@example.com",
        "b@c.d",
    ],
    "visibility": ["shared", "shared", "shared", "manager_private", ""],
    "category": ["achievement", "learning", "Learning"],
    "entries.status": [
        "published",
        "published",
        "published",
        "draft",
        "pending_approval",
        "published ",
    ],
    "subscriptions.status": [
        "active",
        "active",
        "active",
        "canceled",
        "expired",
        "past_due",
        "ACTIVE",
    ],
    "plan": ["free", "pro", "pro", "pro_plus", "pro_plus", "starter"],
    "billing_cycle": ["monthly", "annual", "weekly"],
    "reaction": ["thumbs_up", "heart", "tada", "eyes", "fire"],
    "feature": ["ai_summary", "ai_summary", "goal_report"],
    "type": ["bug", "feature", "support", "Bug"],
}

TEXTS = [
    "",
    "  ",
    "\t",
    "None",
    "nan",
    "NULL",
    'a "b", \\c\r\nd',
    "日本語 😀",
    "\u2028",
    "plain words",
    "x" * 3000,
]

DAYS = [
    *(
        "2019-12-31",
        "2022-04-01",
        "2022-09-30",
        "2022-10-01",
        "2022-10-14",
        "2023-01-29",
        "2023-01-31",
    ),
    *(
        "2023-02-28",
        "2023-03-31",
        "2023-04-01",
        "2023-05-31",
        "2023-06-30",
        "2023-12-31",
        "2024-01-01",
    ),
    *(
        "2024-01-30",
        "2024-02-29",
        "2024-03-31",
        "2024-04-01",
        "2024-04-30",
        "2024-05-30",
        "2024-05-31",
    ),
    *(
        "2024-06-01",
        "2024-06-15",
        "2024-06-16",
        "2024-06-30",
        "2024-07-01",
        "2024-07-30",
        "2024-07-31",
    ),
]
OUTLIER_DAYS = ["1500-02-11", "1969-12-31", "2042-06-09"]
TIMES = ["00:00:00", "00:00:00", "00:20:00", "10:30:00.25", "23:59:59.999999"]
OFFSET_MINUTES = [0, 0, 330, -480]
MALFORMED_TIMESTAMPS = [
    "nan",
    "",
    "2024-02-30",
    "31/05/2024",
    "2024",
    "2024-07-02T25:61:00+00:00",
    "2024-07-02T10:00:00",
]


def write_messy_tables(output_dir: Path, seed: int) -> str:
    """Write the extracts, the change tables and a price list to `output_dir`, and return its path."""
    rng = random.Random(seed)

    def generate_id() -> str:
        uuid_str = str(uuid.UUID(int=rng.getrandbits(128)))
        return uuid_str[:-2] + "00" if rng.random() < 0.03 else uuid_str

    ids = {
        name: [generate_id() for _ in range(size)] for name, size in TABLE_SIZES.items()
    }

    def generate_value(table: str, column: str, column_type: str) -> str | None:
        if rng.random() < 0.08:
            return None
        if column in FOREIGN_KEY_TABLES:
            parent_ids = ids[FOREIGN_KEY_TABLES[column]]
            return rng.choices(
                [rng.choice(parent_ids[:4]), rng.choice(parent_ids), "gone"],
                [33, 62, 5],
            )[0]
        if column_type == INSTANT:
            timestamp = datetime.fromisoformat(
                f"{rng.choice(DAYS)}T{rng.choice(TIMES)}"
            ).replace(tzinfo=UTC)
            return timestamp.astimezone(
                timezone(timedelta(minutes=rng.choice(OFFSET_MINUTES)))
            ).isoformat()
        if column_type == DATE:
            return rng.choice(
                OUTLIER_DAYS
                if rng.random() < 0.01
                else DAYS[: rng.randint(12, len(DAYS))]
            )
        if column_type == FLAG:
            return rng.choice(["False", "False", "False", "True"])
        return rng.choice(
            CATEGORICAL_VALUES.get(f"{table}.{column}")
            or CATEGORICAL_VALUES.get(column)
            or TEXTS
        )

    def generate_record(table: str, row_id: str) -> dict:
        columns = SOURCE_TABLES[table].columns
        return {
            name: generate_value(table, name, column_type)
            for name, column_type in columns.items()
        } | {"id": row_id}

    def write_with_duplicates(name: str, rows: list[dict]) -> None:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        schema = [
            (column, pa.date32() if column == "extract_date" else pa.string())
            for column in rows[0]
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )

    for name in TABLE_SIZES:
        write_with_duplicates(
            name, [generate_record(name, row_id) for row_id in ids[name]]
        )

    changed_ids_by_table = {}
    for table in ("users", "entries", "boards", "memberships", "subscriptions"):
        changed_ids = changed_ids_by_table[table] = ids[table][
            : len(ids[table]) // 4
        ] + [generate_id() for _ in range(10)]
        rows = []
        for day in range(1, 6):
            for row_id in rng.sample(changed_ids, len(changed_ids) // 2):
                row = generate_record(table, row_id) | {
                    "extract_date": date(2024, 7, day)
                }
                if rng.random() < 0.4:
                    row["updatedAt"] = (
                        f"2024-08-{day + rng.randint(0, 2):02d}T08:00:00+00:00"
                    )
                if table == "entries" and rng.random() < 0.15:
                    row[rng.choice(["entryDate", "createdAt", "updatedAt"])] = (
                        rng.choice(MALFORMED_TIMESTAMPS)
                    )
                rows.append(row)
        write_with_duplicates(CHANGE_TABLES[table], rows)

    deletions = [
        {
            "id": row_id,
            "table_name": table,
            "deleted_at": f"{day}T01:00:00+05:30",
            "extract_date": day,
        }
        for table, changed_ids in changed_ids_by_table.items()
        for day in (date(2024, 7, day_of_month) for day_of_month in range(1, 6))
        for row_id in rng.sample(
            [*changed_ids, *ids[table][-5:], "gone"], len(changed_ids) // 8
        )
    ]
    write_with_duplicates(DELETIONS_TABLE, deletions)

    def to_decimal_array(*amounts: str) -> pa.Array:
        return pa.array(map(Decimal, amounts), pa.decimal128(18, 2))

    price_list = {
        "plan": ["free", "pro", "pro_plus"],
        "monthly_price": to_decimal_array("0.00", "9.99", "20.00"),
        "annual_price": to_decimal_array("0.00", "100.02", "199.00"),
    }
    pq.write_table(pa.table(price_list), output_dir / "plan_pricing.parquet")
    return str(output_dir)
