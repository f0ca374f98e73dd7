-- Pairs of observation periods of one person sharing at least one day, with the days shared.
SELECT a.person_id,
       a.observation_period_id AS observation_period_id_a,
       b.observation_period_id AS observation_period_id_b,
       CAST(date_diff('day',
                      greatest(a.observation_period_start_date, b.observation_period_start_date),
                      least(a.observation_period_end_date, b.observation_period_end_date)) + 1
            AS INTEGER) AS overlap_days
FROM observation_period a
JOIN observation_period b
  ON a.person_id = b.person_id
 AND a.observation_period_id < b.observation_period_id
 AND a.observation_period_start_date <= b.observation_period_end_date
 AND b.observation_period_start_date <= a.observation_period_end_date
WHERE a.observation_period_start_date <= a.observation_period_end_date
  AND b.observation_period_start_date <= b.observation_period_end_date
