-- People in each cohort on some day of a year over people observed in that year.
WITH years AS (SELECT DISTINCT year(observation_period_start_date) AS index_year FROM observation_period),
observed AS (
    SELECT DISTINCT p.person_id, y.index_year, c.concept_name AS gender,
           CAST(trunc((y.index_year - p.year_of_birth) / 10) AS INTEGER) AS age_decile
    FROM observation_period o
    JOIN years y ON y.index_year BETWEEN year(o.observation_period_start_date) AND year(o.observation_period_end_date)
    JOIN person p ON o.person_id = p.person_id
    JOIN concept c ON p.gender_concept_id = c.concept_id
)
SELECT i.cohort_definition_id, CAST(o.index_year AS INTEGER) AS index_year, o.gender, o.age_decile,
       nullif(count(*) FILTER (WHERE m.subject_id IS NOT NULL), 0) AS person_count, count(*) AS total_count,
       nullif(count(*) FILTER (WHERE m.subject_id IS NOT NULL), 0) / count(*) AS prevalence
FROM (SELECT DISTINCT cohort_definition_id FROM study_cohort) i
CROSS JOIN observed o
LEFT JOIN (
    SELECT DISTINCT s.cohort_definition_id, s.subject_id, y.index_year
    FROM study_cohort s
    JOIN years y ON s.cohort_start_date <= make_date(CAST(y.index_year AS INTEGER), 12, 31)
     AND CASE WHEN s.cohort_end_date >= s.cohort_start_date THEN s.cohort_end_date ELSE s.cohort_start_date END
         >= make_date(CAST(y.index_year AS INTEGER), 1, 1)
) m ON m.cohort_definition_id = i.cohort_definition_id AND m.subject_id = o.person_id AND m.index_year = o.index_year
GROUP BY i.cohort_definition_id, o.index_year, o.gender, o.age_decile
