-- First outcomes in equally long windows before and after the first exposure, day by day.
WITH first_era AS (
    SELECT person_id, drug_concept_id, drug_era_start_date AS index_date, drug_era_end_date AS era_end
    FROM drug_era
    WHERE drug_concept_id > 0
    QUALIFY row_number() OVER (PARTITION BY person_id, drug_concept_id
                               ORDER BY drug_era_start_date, drug_era_end_date NULLS LAST) = 1
),
users AS (
    SELECT f.person_id, f.drug_concept_id, f.index_date, max(k.n) AS d
    FROM first_era f
    JOIN observation_period o
      ON f.person_id = o.person_id
     AND f.index_date BETWEEN o.observation_period_start_date + 365 AND o.observation_period_end_date
    JOIN (SELECT CAST(unnest(generate_series(1, 9000)) AS INTEGER) AS n) k
      ON f.index_date + k.n <= f.era_end AND f.index_date - k.n >= o.observation_period_start_date
     AND f.index_date + k.n <= o.observation_period_end_date
    GROUP BY ALL
),
firsts AS (
    SELECT cohort_definition_id, subject_id, min(cohort_start_date) AS onset FROM study_cohort GROUP BY ALL
),
days AS (
    SELECT person_id, drug_concept_id, index_date + k AS day, k > 0 AS is_after
    FROM (SELECT *, CAST(unnest(generate_series(-d, d)) AS INTEGER) AS k FROM users) WHERE k <> 0
),
counted AS (
    SELECT w.drug_concept_id, i.cohort_definition_id AS outcome_id,
           count(*) FILTER (WHERE NOT is_after AND day = onset) AS cases_before,
           count(*) FILTER (WHERE NOT is_after) / 365.25 AS years_before,
           count(*) FILTER (WHERE is_after AND day = onset) AS cases_after,
           count(*) FILTER (WHERE is_after) / 365.25 AS years_after
    FROM days w
    CROSS JOIN (SELECT DISTINCT cohort_definition_id FROM study_cohort) i
    LEFT JOIN firsts f ON f.cohort_definition_id = i.cohort_definition_id AND f.subject_id = w.person_id
    WHERE f.onset IS NULL OR w.day <= f.onset
    GROUP BY ALL
)
SELECT c.drug_concept_id AS cohort_definition_id, c.outcome_id AS condition_concept_id, u.users,
       c.cases_before, c.years_before, c.cases_after, c.years_after,
       (c.cases_after / nullif(c.years_after, 0)) / nullif(c.cases_before / nullif(c.years_before, 0), 0) AS rate_ratio
FROM counted c
JOIN (SELECT drug_concept_id, count(*) AS users FROM users GROUP BY ALL) u ON c.drug_concept_id = u.drug_concept_id
WHERE c.cases_before + c.cases_after > 0
