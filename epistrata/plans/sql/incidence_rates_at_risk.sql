-- First-ever entries per 1,000 person-years at risk, day by day: one row per person and observed day.
WITH years AS (SELECT DISTINCT year(observation_period_start_date) AS index_year FROM observation_period),
days AS (
    SELECT DISTINCT person_id, CAST(unnest(generate_series(
               CAST(observation_period_start_date AS TIMESTAMP),
               CAST(least(observation_period_end_date,
                          (SELECT make_date(CAST(max(index_year) AS INTEGER), 12, 31) FROM years)) AS TIMESTAMP),
               INTERVAL 1 DAY)) AS DATE) AS day
    FROM observation_period
    WHERE observation_period_end_date >= observation_period_start_date
),
strata AS (
    SELECT p.person_id, c.concept_name AS gender, p.year_of_birth
    FROM person p JOIN concept c ON p.gender_concept_id = c.concept_id
),
firsts AS (
    SELECT cohort_definition_id, subject_id, min(cohort_start_date) AS entry
    FROM cohort GROUP BY ALL
),
at_risk AS (
    SELECT i.cohort_definition_id, d.person_id, year(d.day) AS index_year, count(*) AS n_days,
           count(*) FILTER (WHERE d.day = f.entry) AS n_entries
    FROM (SELECT DISTINCT cohort_definition_id FROM cohort) i
    CROSS JOIN days d
    LEFT JOIN firsts f ON f.cohort_definition_id = i.cohort_definition_id AND f.subject_id = d.person_id
    WHERE (f.entry IS NULL OR d.day <= f.entry) AND year(d.day) IN (SELECT index_year FROM years)
    GROUP BY ALL
)
SELECT a.cohort_definition_id, CAST(a.index_year AS INTEGER) AS index_year, s.gender,
       CAST(trunc((a.index_year - s.year_of_birth) / 10) AS INTEGER) AS age_decile,
       count(*) AS persons_at_risk, CAST(sum(a.n_entries) AS BIGINT) AS cases,
       CAST(sum(a.n_days) AS DOUBLE) / 365.25 AS person_years,
       1000 * CAST(sum(a.n_entries) AS DOUBLE) / (CAST(sum(a.n_days) AS DOUBLE) / 365.25) AS rate_per_1000_years
FROM at_risk a JOIN strata s ON a.person_id = s.person_id
GROUP BY ALL
