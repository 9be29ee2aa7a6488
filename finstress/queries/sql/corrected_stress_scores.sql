-- Scores with the transaction feed applied and the users as stored.
WITH raw_transactions AS ${merged_transactions}
SELECT * FROM ${stress_scores}
