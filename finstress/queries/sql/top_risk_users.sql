SELECT * FROM ${rank_by_priority} WHERE priority_rank <= 500 ORDER BY priority_rank
