-- Overall incidence of every cohort in the cohort table, sharing one person-time total.
WITH pt AS (
    SELECT sum(CAST(trunc(date_diff('day', observation_period_start_date,
                                    observation_period_end_date) / 365.25) AS BIGINT)) AS person_time
    FROM observation_period
)
SELECT (SELECT cdm_source_name FROM cdm_source) AS cdm_source_name,
       c.cohort_definition_id,
       CAST(count(DISTINCT c.subject_id) AS DOUBLE)
       / CAST(NULLIF((SELECT person_time FROM pt), 0) AS DOUBLE) * 100000 AS incidence_per_100k_years
FROM cohort c
GROUP BY c.cohort_definition_id
