-- Overall incidence of cohort 1771 with year bounds 2010-2016: entries by entry year, periods only
-- when they start in or after 2010 and end in or before 2016.
SELECT (SELECT cdm_source_name FROM cdm_source) AS cdm_source_name,
       CAST((SELECT count(DISTINCT subject_id) FROM cohort
             WHERE cohort_definition_id = 1771
               AND year(cohort_start_date) BETWEEN 2010 AND 2016) AS DOUBLE)
       / CAST(NULLIF((SELECT sum(CAST(trunc(date_diff('day', observation_period_start_date,
                                                       observation_period_end_date) / 365.25) AS BIGINT))
                      FROM observation_period
                      WHERE year(observation_period_start_date) >= 2010
                        AND year(observation_period_end_date) <= 2016), 0) AS DOUBLE)
       * 100000 AS incidence_per_100k_years
