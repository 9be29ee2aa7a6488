"""Row-by-row reference implementation of the models in exact fractions, sharing no code with the library."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date
from fractions import Fraction
from statistics import mean, variance

from tests.support import Rows

_HIGH_RISK_CATEGORIES = {"payday_loan", "atm_cash", "gambling", "alcohol_tobacco"}
_WEIGHTS = (25, 20, 15, 20, 10, 5, 5)


def group_rows(rows: Rows, *keys: str) -> dict[tuple, Rows]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def as_floats(rows: Rows) -> Rows:
    return [
        {name: float(v) if isinstance(v, Fraction) else v for name, v in row.items()}
        for row in rows
    ]


def round_half_up(value: Fraction | None, decimals: int = 4) -> Fraction | None:
    if value is None:
        return None
    magnitude = math.floor(abs(value) * 10**decimals + Fraction(1, 2))
    return Fraction(magnitude if value > 0 else -magnitude, 10**decimals)


def _sqrt(value: Fraction) -> Fraction:
    return Fraction(math.isqrt(math.floor(value * 10**40)), 10**20)


def _rounded_sqrt(value: Fraction) -> Fraction:
    return Fraction((math.isqrt(math.floor(4 * value * 10**8)) + 1) // 2, 10**4)


def _safe_divide(numerator, denominator) -> Fraction | None:
    return (
        None
        if numerator is None or not denominator
        else Fraction(numerator) / denominator
    )


def _safe_subtract(a, b) -> Fraction | None:
    return None if a is None or b is None else a - b


def _non_null_values(rows: Rows, column: str) -> list:
    return [row[column] for row in rows if row[column] is not None]


def _mean(values: list) -> Fraction | None:
    return mean(values) if values else None


def _sort_by_month(rows: Rows) -> Rows:
    return sorted(rows, key=lambda row: row["txn_month"] or date.max)


def compute_cashflow(transactions: Rows, users: Rows) -> Rows:
    users_by_id = {user["user_id"]: user for user in users}
    staged = [
        {
            **row,
            "month": row["transaction_date"] and row["transaction_date"].replace(day=1),
        }
        for row in transactions
        if row["user_id"] in users_by_id
    ]

    def sum_amounts(rows: Rows) -> Fraction | None:
        amounts = [
            round_half_up(Fraction(amount), 2)
            for amount in _non_null_values(rows, "amount")
            if math.isfinite(amount)
        ]
        return sum(amounts) if amounts else None

    cashflow = []
    for (user_id, month), rows in group_rows(staged, "user_id", "month").items():
        by_type, by_category = group_rows(rows, "transaction_type"), group_rows(
            rows, "category"
        )
        cashflow.append(
            {
                "user_id": user_id,
                "txn_month": month,
                "cohort": users_by_id[user_id]["cohort"],
                "state": users_by_id[user_id]["state"],
                "monthly_income": sum_amounts(by_type["credit",]),
                "income_events": len(by_type["credit",]),
                "monthly_spend": sum_amounts(by_type["debit",]),
                "high_risk_spend": sum_amounts(
                    [row for row in rows if row["category"] in _HIGH_RISK_CATEGORIES]
                ),
                "payday_loan_count": len(by_category["payday_loan",]),
                "weekend_spend": sum_amounts(
                    [
                        r
                        for r in by_type["debit",]
                        if month and r["transaction_date"].weekday() > 4
                    ]
                ),
                "atm_spend": sum_amounts(by_category["atm_cash",]),
            }
        )
    return cashflow


def compute_scores(cashflow: Rows) -> Rows:
    scored = []
    for rows in group_rows(cashflow, "user_id").values():
        history: Rows = []
        for row in _sort_by_month(rows):
            row = {**row, **_compute_signals(row, history)}
            history.append({**row, **_compute_score(row, history)})
        scored += history
    return scored


def _compute_signals(row: dict, history: Rows) -> dict:
    incomes, spends = (
        _non_null_values([*history[-2:], row], name)
        for name in ("monthly_income", "monthly_spend")
    )
    previous_row = history[-1] if history else {}
    income = row["monthly_income"]
    spend = row["monthly_spend"]
    avg_income = _mean(incomes)
    income_drop_flag = int(income is not None and income < avg_income * Fraction(7, 10))
    income_cv = None
    if len(incomes) > 1 and avg_income:
        income_cv = _rounded_sqrt(variance(incomes) / avg_income**2) * (
            1 if avg_income > 0 else -1
        )
    return {
        "income_stddev_3m": _sqrt(variance(incomes)) if len(incomes) > 1 else None,
        "income_avg_3m": avg_income,
        "spend_stddev_3m": _sqrt(variance(spends)) if len(spends) > 1 else None,
        "income_mom_delta": _safe_subtract(income, previous_row.get("monthly_income")),
        "spend_mom_delta": _safe_subtract(spend, previous_row.get("monthly_spend")),
        "income_2m_ago": history[-2]["monthly_income"] if len(history) > 1 else None,
        "spend_to_income_ratio": round_half_up(_safe_divide(spend, income)),
        "income_cv": income_cv,
        "income_drop_flag": income_drop_flag,
        "consecutive_low_income": income_drop_flag
        * previous_row.get("income_drop_flag", 0),
        "weekend_spend_share": round_half_up(_safe_divide(row["weekend_spend"], spend)),
        "atm_cash_ratio": round_half_up(_safe_divide(row["atm_spend"], spend)),
    }


def _compute_score(row: dict, history: Rows) -> dict:
    uncapped = {
        "score_spend_pressure": (row["spend_to_income_ratio"] or 0) / Fraction(3, 2),
        "score_income_irregular": (row["income_cv"] or 0) * 2,
        "score_high_risk_exposure": (
            _safe_divide(row["high_risk_spend"], row["monthly_spend"]) or 0
        )
        * 5,
        "score_income_shock": Fraction(
            4 * row["income_drop_flag"] + row["consecutive_low_income"], 5
        ),
        "score_payday_dependency": Fraction(row["payday_loan_count"], 2),
        "score_atm_dependency": (row["atm_cash_ratio"] or 0) * 4,
        "score_impulse_spend": (row["weekend_spend_share"] or 0) * Fraction(5, 2),
    }
    components = {name: Fraction(min(value, 1)) for name, value in uncapped.items()}
    score = round_half_up(
        sum(weight * value for weight, value in zip(_WEIGHTS, components.values()))
        / 100
    )
    previous_scores = _non_null_values(history[-2:], "behavioral_stress_score")
    return {
        **components,
        "behavioral_stress_score": score,
        "stress_band": ("LOW", "MODERATE", "HIGH", "CRITICAL")[
            sum(10 * score >= threshold for threshold in (3, 5, 7))
        ],
        "stress_score_delta": score - previous_scores[-1] if previous_scores else None,
        "rolling_3m_avg_stress": round_half_up(mean([*previous_scores, score])),
    }


def cohort_health(scored: Rows) -> Rows:
    health = []
    for (cohort,), cohort_rows in group_rows(scored, "cohort").items():
        monthly_means = []
        for (month,), rows in group_rows(
            _sort_by_month(cohort_rows), "txn_month"
        ).items():
            scores, bands = sorted(
                _non_null_values(rows, "behavioral_stress_score")
            ), _non_null_values(rows, "stress_band")
            monthly_means.append(mean(scores))
            borrower_count = sum(row["payday_loan_count"] > 0 for row in rows)
            health.append(
                {
                    "cohort": cohort,
                    "txn_month": month,
                    "active_users": len(rows),
                    "avg_stress_score": round_half_up(monthly_means[-1]),
                    "stress_score_stddev": (
                        _rounded_sqrt(variance(scores)) if len(rows) > 1 else None
                    ),
                    "stress_p50": round_half_up(_percentile(scores, Fraction(1, 2))),
                    "stress_p90": round_half_up(_percentile(scores, Fraction(9, 10))),
                    **{
                        f"{band.lower()}_count": bands.count(band)
                        for band in ("CRITICAL", "HIGH", "MODERATE", "LOW")
                    },
                    "pct_at_risk": round_half_up(
                        _safe_divide(
                            100 * (bands.count("CRITICAL") + bands.count("HIGH")),
                            len(rows),
                        ),
                        2,
                    ),
                    "avg_spend_to_income": round_half_up(
                        _mean(_non_null_values(rows, "spend_to_income_ratio"))
                    ),
                    "avg_income_cv": round_half_up(
                        _mean(_non_null_values(rows, "income_cv"))
                    ),
                    "pct_using_payday_loans": round_half_up(
                        _safe_divide(100 * borrower_count, len(rows)), 2
                    ),
                    "rolling_3m_avg_stress": round_half_up(mean(monthly_means[-3:])),
                }
            )
    return health


def _percentile(sorted_values: list[Fraction], quantile: Fraction) -> Fraction:
    position = quantile * (len(sorted_values) - 1)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return lower + (upper - lower) * (position % 1)
