-- Whole years of observation: each period's days over 365.25 truncated toward zero, then summed.
SELECT CAST(sum(CAST(trunc(date_diff('day', observation_period_start_date,
                                     observation_period_end_date) / 365.25) AS BIGINT)) AS BIGINT)
       AS person_time
FROM observation_period
