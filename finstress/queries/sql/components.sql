-- The seven components in order, with their standard weights in percent.
SELECT * FROM (VALUES
    (1, 'spend_pressure', 25),
    (2, 'income_irregular', 20),
    (3, 'high_risk_exposure', 15),
    (4, 'income_shock', 20),
    (5, 'payday_dependency', 10),
    (6, 'atm_dependency', 5),
    (7, 'impulse_spend', 5)
) AS components (place, component, weight)
