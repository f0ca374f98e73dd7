-- Kaplan-Meier estimate for each drug's new users and each outcome, at every day with a case.
WITH first_era AS (
    SELECT person_id, drug_concept_id, min(drug_era_start_date) AS index_date
    FROM drug_era WHERE drug_concept_id > 0 GROUP BY ALL
),
followed AS (
    SELECT f.person_id, f.drug_concept_id, f.index_date, max(o.observation_period_end_date) AS last_day
    FROM first_era f
    JOIN observation_period o
      ON f.person_id = o.person_id
     AND f.index_date BETWEEN o.observation_period_start_date AND o.observation_period_end_date
    GROUP BY ALL
    HAVING bool_or(o.observation_period_start_date + 365 <= f.index_date)
),
firsts AS (
    SELECT cohort_definition_id, subject_id, min(cohort_start_date) AS onset FROM cohort GROUP BY ALL
),
times AS (
    SELECT u.drug_concept_id, i.cohort_definition_id AS outcome_id,
           coalesce(f.onset <= u.last_day, false) AS is_case,
           CASE WHEN f.onset <= u.last_day THEN f.onset ELSE u.last_day END - u.index_date AS day
    FROM followed u
    CROSS JOIN (SELECT DISTINCT cohort_definition_id FROM cohort) i
    LEFT JOIN firsts f ON f.cohort_definition_id = i.cohort_definition_id AND f.subject_id = u.person_id
    WHERE f.onset IS NULL OR f.onset > u.index_date
),
case_days AS (
    SELECT drug_concept_id, outcome_id, day, count(*) AS cases FROM times WHERE is_case GROUP BY ALL
),
risk AS (
    SELECT c.drug_concept_id, c.outcome_id, c.day, c.cases, count(*) AS at_risk
    FROM case_days c
    JOIN times t ON t.drug_concept_id = c.drug_concept_id AND t.outcome_id = c.outcome_id AND t.day >= c.day
    GROUP BY ALL
)
SELECT r.drug_concept_id AS cohort_definition_id, r.outcome_id AS condition_concept_id, CAST(r.day AS INTEGER) AS day,
       r.at_risk, r.cases, product(1 - e.cases / e.at_risk) AS event_free
FROM risk r
JOIN risk e ON e.drug_concept_id = r.drug_concept_id AND e.outcome_id = r.outcome_id AND e.day <= r.day
GROUP BY ALL
