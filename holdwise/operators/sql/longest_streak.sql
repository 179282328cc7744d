SELECT institution_id, max(consecutive_count) AS max_consecutive FROM reporting_streaks GROUP BY institution_id
