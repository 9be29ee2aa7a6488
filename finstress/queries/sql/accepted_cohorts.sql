-- The six cohorts that the source is expected to send.
SELECT unnest([
    'stable_earner', 'gig_worker', 'stressed_spender', 'financially_distressed', 'high_earner', 'recovering'
])
