"""A small financial test dataset of edge cases. All data, including the malformed CSV lines, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

from finstress import rules
from finstress.sources.schemas import TRANSACTIONS, USERS
from tests.support import Rows, make_transaction, user

POOLED_ACCOUNT = "pool"

_USER_IDS = [POOLED_ACCOUNT, "", " u1", "Ü", "￮", "😀", *(f"u{n}" for n in range(40))]
_COHORTS = [*rules.COHORTS, None, "", "Gig_Worker", 'review, "manual"', "line\nbreak"]
_CATEGORIES = [
    *rules.HIGH_RISK_CATEGORIES,
    "payday_loan",
    "groceries",
    "rent",
    "transfer_in",
    None,
    "",
    "ATM_CASH",
]
_TYPES = ["debit"] * 8 + ["credit"] * 4 + [None, "refund", "Debit", "credit "]
_MERCHANTS = [
    "Corner Shop",
    " corner shop ",
    "CAFÉ",
    "Café",
    "Café",
    "食堂",
    'A "B", C',
    "",
    "  ",
    None,
]

# Round amounts produce ratios and means that fall exactly on rounding ties.
_AMOUNTS = [
    10.0,
    20.0,
    25.0,
    40.0,
    80.0,
    125.0,
    200.0,
    400.0,
    1000.0,
    1600.0,
    0.01,
    0.05,
    19.99,
    333.33,
] * 3
_AMOUNTS += [
    0.0,
    None,
    -10.0,
    -200.0,
    250_000.0,
    1.234,
    1e300,
    math.nan,
    math.inf,
    -math.inf,
]

_TRANSACTION_LINES = [
    ",".join(TRANSACTIONS.names),
    "",
    None,
    "c1,v1,2024-01-06,Shop,atm_cash,10.50,debit,true,atm",
    'c2,v1,2024-02-29,"A ""B"", C",rent,-0,debit,FALSE,""',
    '"c3","v1","2024-02-01"," spaced ","transfer_in","007","credit","tRuE","line\nbreak"',
    "c4,,,,,,,,",
    f'c5,v2,2024-03-01,"{"memo, " * 3000}",rent,5,debit,,ach',
    "c1,v1,2024-01-06,Shop,atm_cash,10.50,debit,true,atm",
    '"c1",v2,2024-01-07,Other,rent,1,debit,false,ach',
    "c6,v1,2023-02-29,Shop,rent,1,debit,true,ach",
    "c6,v1,2024-04-01,Shop,rent,1,debit,true,ach",
    "c7,v1,2024-4-01,Shop,rent,1,debit,true,ach",
    "c8,v1,2024-04-01,Shop,rent,1e3,debit,true,ach",
    "c9,v1,2024-04-01,Shop,rent, 1,debit,true,ach",
    "c10,v1,2024-04-01,Shop,rent,1.,debit,true,ach",
    "c11,v1,2024-04-01,Shop,rent,١٢,debit,true,ach",
    "c12,v1,2024-04-01,Shop,rent,1,debit,yes,ach",
    'c13,v1,2024-04-01,Shop,rent,"1\n",debit,true,ach',
    ",v1,2024-04-01,Shop,rent,1,debit,true,ach",
    '"",v1,never,Shop,rent,1,debit,true,ach',
    "c14,v1,2024-04-01,Shop,rent,1,debit,true",
    "c15,v1,2024-04-01,Shop,rent,1,debit,true,ach,",
    'c16,v1,2024-04-01,"Shop,rent,1,debit,true,ach',
    'c17,v1,2024-04-01,Sh"op,rent,1,debit,true,ach',
    'c18,v1,2024-04-01,"Shop" ,rent,1,debit,true,ach',
    " ",
]
_USER_LINES = [
    ",".join(USERS.names),
    "v1,gig_worker,TX,-1,2000.5,0.5,0.5,0.1,2023-01-01",
    'v2,"review, ""manual""", ca,2147483647,,,,,',
    "v3,gig_worker,TX,2147483648,1,1,1,1,2023-01-01",
    "v4,gig_worker,TX,+30,1,1,1,1,2023-01-01",
    "v5,gig_worker,TX,30.0,1,1,1,1,2023-01-01",
    "v6,gig_worker,TX,30,NaN,1,1,1,2023-01-01",
    "v7,gig_worker,TX,30,1,1,1,1,0000-01-01",
    "v1,high_earner,NY,40,1,1,1,1,2023-01-01",
    ",gig_worker,TX,30,1,1,1,1,2023-01-01",
]


def generate_edge_case_tables(seed: int = 7, size: int = 2500) -> dict[str, Rows]:
    """Generate rows for all nine source tables. The pooled account has a third of the transactions and periods."""
    generator = _RandomDataGenerator(seed)
    transactions = [generator.transaction(f"t{n}") for n in range(size)]
    transactions += [
        {**row, "transaction_id": f"copy{n}"}
        for n, row in enumerate(transactions[:60] * 2)
    ]
    transactions += [
        make_transaction("only-undated", "undated", None, "payday_loan"),
        make_transaction(
            "long-ago", "u1", "1969-12-31", "transfer_in", 500.0, "credit"
        ),
        make_transaction(
            "first-day", "ancient", "0001-01-01", "payday_loan", 5.0, "credit"
        ),
        make_transaction("to-be-moved", "emptied", "2022-03-05", "gambling"),
    ]
    users = [generator.user(user_id) for user_id in _USER_IDS]
    users += [
        user("ancient", created_at=date.min),
        user("not yet", created_at=date.max),
    ]
    users += [
        user("undated"),
        user("idle", "cohort of the idle"),
        user("emptied", "cohort of one"),
    ]

    transaction_updates = [
        generator.transaction(
            generator.choice([None, f"t{generator.randrange(size + 150)}"])
        )
        for _ in range(40)
    ]
    transaction_updates += [
        generator.transaction(f"t{generator.randrange(size - 150, size + 150)}")
        for _ in range(300)
    ]
    transaction_updates += [
        make_transaction("to-be-moved", "u2", "2025-01-04"),
        *(generator.transaction("t0") for _ in range(100)),
    ]
    user_updates = [
        generator.user(
            generator.choice([None, "stranger", "newcomer", *_USER_IDS[:12]])
        )
        for _ in range(30)
    ]
    periods = [generator.period() for _ in range(150)]
    return {
        "raw_transactions": transactions,
        "raw_users": users,
        "transaction_feed": generator.feed(transaction_updates),
        "user_feed": generator.feed(user_updates),
        "stress_periods": [
            *periods,
            *periods,
            _make_period("u3", date(2024, 9, 1), date(9999, 12, 31)),
        ],
        "transaction_csv_lines": _make_csv_lines(_TRANSACTION_LINES),
        "user_csv_lines": _make_csv_lines(_USER_LINES),
        "segment_filters": [
            {"filter_id": -1},
            {
                "filter_id": -2,
                "bands": ["LOW", "LOW", None, "low"],
                "cohorts": [None, "", ""],
                "top_n": 3,
            },
            {"filter_id": -3, "bands": list(rules.BANDS), "top_n": 0},
            {"filter_id": -4, "bands": [], "cohorts": []},
            {"filter_id": -5, "bands": list(rules.BANDS), "top_n": 100},
        ],
        "score_weights": [
            {"weight_set_id": -1, **rules.STANDARD_WEIGHTS},
            {"weight_set_id": -2},
            {"weight_set_id": -3, "high_risk_exposure": -35, "impulse_spend": 250},
        ],
    }


class _RandomDataGenerator(random.Random):
    def day(self) -> date | None:
        return (
            None
            if self.random() < 0.03
            else date(2023, 11, 1) + timedelta(self.randrange(426))
        )

    def owner(self) -> str | None:
        return (
            POOLED_ACCOUNT
            if self.random() < 1 / 3
            else self.choice([*_USER_IDS, None, "stranger"])
        )

    def transaction(self, transaction_id: str | None) -> dict:
        return {
            "transaction_id": transaction_id,
            "user_id": self.owner(),
            "transaction_date": self.day(),
            "merchant_name": self.choice([*_MERCHANTS, f"shop {self.randrange(200)}"]),
            "category": self.choice(_CATEGORIES),
            "amount": self.choice(_AMOUNTS),
            "transaction_type": self.choice(_TYPES),
            "is_stress_period": self.choice([True, False, False, False, False, None]),
            "channel": self.choice(["online", "atm", None]),
        }

    def user(self, user_id: str | None) -> dict:
        return {
            "user_id": user_id,
            "cohort": self.choice(_COHORTS),
            "state": self.choice(["TX", "n/a", " ca", "", None]),
            "age": self.choice([None, -1, 0, 19, 20, 45, 123]),
            "avg_monthly_income": self.choice(
                [None, 0.0, -5.0, 0.1 + 0.2, 3000.0, math.nan, math.inf]
            ),
            "created_at": self.choice(
                [None, date(2023, 1, 5), date(2023, 12, 31), date(2024, 1, 1)]
            ),
        }

    def period(self) -> dict:
        start = self.day()
        end = (
            start + timedelta(self.choice([-3, 0, 1, 5, 20, 70]))
            if start and self.random() > 0.05
            else self.day()
        )
        return _make_period(self.owner(), start, end)

    def feed(self, records: Rows) -> Rows:
        """Build a change feed with out-of-order messages, tied timestamps and duplicate deliveries."""
        timestamps = [
            datetime(2025, 1, 1, 23, 59, 59) + timedelta(hours=12 * step)
            for step in range(8)
        ]
        messages = [
            {"message_id": n, **record, "posted_at": self.choice(timestamps)}
            for n, record in enumerate(records)
        ]
        return messages + self.sample(messages, len(messages) // 5)


def _make_period(user_id: str | None, start: date | None, end: date | None) -> dict:
    return {"user_id": user_id, "start_date": start, "end_date": end}


def _make_csv_lines(lines: list[str | None]) -> Rows:
    return [
        {"line_id": n, "file_name": f"odd_{n // 10}.csv", "line_text": line}
        for n, line in enumerate(lines)
    ][::-1]
