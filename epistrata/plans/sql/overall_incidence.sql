-- Overall incidence of cohort 1771: distinct subjects per 100,000 whole person-years, where each
-- period's days over 365.25 are truncated toward zero before summing.
SELECT (SELECT cdm_source_name FROM cdm_source) AS cdm_source_name,
       CAST((SELECT count(DISTINCT subject_id) FROM cohort WHERE cohort_definition_id = 1771) AS DOUBLE)
       / CAST(NULLIF((SELECT sum(CAST(trunc(date_diff('day', observation_period_start_date,
                                                       observation_period_end_date) / 365.25) AS BIGINT))
                      FROM observation_period), 0) AS DOUBLE)
       * 100000 AS incidence_per_100k_years
