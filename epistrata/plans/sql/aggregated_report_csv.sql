-- The saved overall incidence report of cohort 1771 as read back, NULL written as 0.
SELECT cdm_source_name AS CDM_SOURCE_NAME,
       coalesce(incidence_per_100k_years, 0.0) AS INCIDENCE_PER_100K_YEARS
FROM (
    SELECT (SELECT cdm_source_name FROM cdm_source) AS cdm_source_name,
           CAST((SELECT count(DISTINCT subject_id) FROM cohort WHERE cohort_definition_id = 1771) AS DOUBLE)
           / CAST(NULLIF((SELECT sum(CAST(trunc(date_diff('day', observation_period_start_date,
                                                           observation_period_end_date) / 365.25) AS BIGINT))
                          FROM observation_period), 0) AS DOUBLE)
           * 100000 AS incidence_per_100k_years
) aggregated
