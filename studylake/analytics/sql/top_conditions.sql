SELECT condition_name, trial_count
FROM condition_shares
ORDER BY popularity_rank, condition_name
LIMIT 20
