WITH published AS ${stress_scores}, corrected AS ${corrected_stress_scores}
SELECT user_id, txn_month,
       CASE WHEN published.user_id IS NULL THEN 'added' WHEN corrected.user_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       published.behavioral_stress_score AS old_score, corrected.behavioral_stress_score AS new_score,
       published.stress_band AS old_band, corrected.stress_band AS new_band
FROM published FULL JOIN corrected USING (user_id, txn_month)
WHERE old_score IS DISTINCT FROM new_score AND txn_month <= (SELECT max(txn_month) FROM published)
