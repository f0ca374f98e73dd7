-- Stratified incidence of every cohort in the cohort table with entry and reporting years bounded
-- to 2010-2016; each cohort gets every denominator stratum. Periods still count in every reporting
-- year they cover, even when they reach outside the bounds.
WITH years AS (
    SELECT DISTINCT CAST(year(observation_period_start_date) AS INTEGER) AS index_year
    FROM observation_period
    WHERE year(observation_period_start_date) BETWEEN 2010 AND 2016
),
strata AS (
    SELECT p.person_id, c.concept_name AS gender, p.year_of_birth
    FROM person p JOIN concept c ON p.gender_concept_id = c.concept_id
),
members AS (
    SELECT DISTINCT o.person_id, y.index_year
    FROM observation_period o
    JOIN years y
      ON y.index_year >= year(o.observation_period_start_date)
     AND y.index_year <= year(o.observation_period_end_date)
),
population AS (
    SELECT m.index_year, s.gender,
           CAST(trunc((m.index_year - s.year_of_birth) / 10) AS INTEGER) AS age_decile,
           count(*) AS total_count
    FROM members m JOIN strata s ON m.person_id = s.person_id
    GROUP BY ALL
),
ids AS (SELECT DISTINCT cohort_definition_id FROM cohort),
cases AS (
    SELECT e.cohort_definition_id, CAST(year(e.cohort_start_date) AS INTEGER) AS index_year, s.gender,
           CAST(trunc((year(e.cohort_start_date) - s.year_of_birth) / 10) AS INTEGER) AS age_decile,
           count(DISTINCT e.subject_id) AS person_count
    FROM cohort e JOIN strata s ON e.subject_id = s.person_id
    WHERE year(e.cohort_start_date) BETWEEN 2010 AND 2016
    GROUP BY ALL
)
SELECT i.cohort_definition_id, p.index_year, p.gender, p.age_decile,
       CAST(c.person_count AS BIGINT) AS person_count,
       CAST(p.total_count AS BIGINT) AS total_count,
       CAST(c.person_count AS DOUBLE) / CAST(p.total_count AS DOUBLE) AS incidence
FROM ids i
CROSS JOIN population p
LEFT JOIN cases c
  ON c.cohort_definition_id = i.cohort_definition_id
 AND p.index_year = c.index_year AND p.gender = c.gender AND p.age_decile = c.age_decile
ORDER BY 1, 2, 3, 4
