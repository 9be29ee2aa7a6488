"""Business rules for the stress score."""

from fractions import Fraction

# Values that the source systems are expected to send.
TRANSACTION_TYPES = ("debit", "credit")
COHORTS = (
    "stable_earner",
    "gig_worker",
    "stressed_spender",
    "financially_distressed",
    "high_earner",
    "recovering",
)

# Spending categories that count as high risk.
HIGH_RISK_CATEGORIES = ("payday_loan", "atm_cash", "gambling", "alcohol_tobacco")

# Spending categories for recurring monthly bills.
BILL_CATEGORIES = ("rent", "utilities")

# The seven score components with their standard weights, in percent.
STANDARD_WEIGHTS = {
    "spend_pressure": 25,
    "income_irregular": 20,
    "high_risk_exposure": 15,
    "income_shock": 20,
    "payday_dependency": 10,
    "atm_dependency": 5,
    "impulse_spend": 5,
}
COMPONENTS = tuple(STANDARD_WEIGHTS)

# Minimum score for each stress band, most severe first. Scores below the last threshold are LOW.
BAND_THRESHOLDS = {"CRITICAL": 0.7, "HIGH": 0.5, "MODERATE": 0.3}
BANDS = (*BAND_THRESHOLDS, "LOW")
AT_RISK_BANDS = ("CRITICAL", "HIGH")

# Monthly income below this fraction of the three-month mean counts as an income drop.
INCOME_DROP_SHARE = Fraction(7, 10)

# Sizes of the two spend-velocity windows, in transactions or in days.
SHORT_WINDOW_SIZE = 7
LONG_WINDOW_SIZE = 30
