-- One row per person and reporting year some period of the person covers, with gender name and
-- age decile.
WITH years AS (
    SELECT DISTINCT CAST(year(observation_period_start_date) AS INTEGER) AS index_year
    FROM observation_period
),
members AS (
    SELECT DISTINCT o.person_id, y.index_year
    FROM observation_period o
    JOIN years y
      ON y.index_year >= year(o.observation_period_start_date)
     AND y.index_year <= year(o.observation_period_end_date)
)
SELECT m.person_id, m.index_year, c.concept_name AS gender,
       CAST(trunc((m.index_year - p.year_of_birth) / 10) AS INTEGER) AS age_decile
FROM members m
JOIN person p ON m.person_id = p.person_id
JOIN concept c ON p.gender_concept_id = c.concept_id
