-- Overall incidence of every cohort in the cohort table with year bounds 2010-2016: entries by
-- entry year, periods only when they start in or after 2010 and end in or before 2016. A cohort
-- without entries inside the bounds has incidence 0.
WITH pt AS (
    SELECT sum(CAST(trunc(date_diff('day', observation_period_start_date,
                                    observation_period_end_date) / 365.25) AS BIGINT)) AS person_time
    FROM observation_period
    WHERE year(observation_period_start_date) >= 2010
      AND year(observation_period_end_date) <= 2016
),
ids AS (SELECT DISTINCT cohort_definition_id FROM cohort),
cases AS (
    SELECT cohort_definition_id, count(DISTINCT subject_id) AS person_count
    FROM cohort
    WHERE year(cohort_start_date) BETWEEN 2010 AND 2016
    GROUP BY cohort_definition_id
)
SELECT (SELECT cdm_source_name FROM cdm_source) AS cdm_source_name,
       i.cohort_definition_id,
       CAST(coalesce(c.person_count, 0) AS DOUBLE)
       / CAST(NULLIF((SELECT person_time FROM pt), 0) AS DOUBLE) * 100000 AS incidence_per_100k_years
FROM ids i LEFT JOIN cases c ON c.cohort_definition_id = i.cohort_definition_id
