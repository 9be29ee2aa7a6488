-- Staged transactions with their amount in whole cents, as integers of any size.
SELECT *, round(if(isfinite(amount), amount, NULL) * 100)::BIGNUM AS cents,
       if(is_high_risk = 1, cents, cents - cents) AS risky_cents
FROM ${stage_transactions}
