SELECT * EXCLUDE (income, spend) FROM ${monthly_cents}
