-- Live FR subscription lines per state.
SELECT state, count(line_id) AS value FROM (SELECT unnest(['current', 'in_progress', 'not_started']) AS state)
LEFT JOIN ({fr_live_cohort}) USING (state) GROUP BY state
