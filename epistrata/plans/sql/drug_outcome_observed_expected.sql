-- Observed outcomes of each drug's new users, and those expected at the rates of all new users of
-- the same gender and age decile.
WITH first_era AS (
    SELECT person_id, drug_concept_id, drug_era_start_date AS index_date, drug_era_end_date AS era_end
    FROM drug_era
    WHERE drug_concept_id > 0
    QUALIFY row_number() OVER (PARTITION BY person_id, drug_concept_id
                               ORDER BY drug_era_start_date, drug_era_end_date NULLS LAST) = 1
),
user_rows AS (
    SELECT f.*, c.concept_name AS gender, trunc((year(f.index_date) - p.year_of_birth) / 10) AS age_decile
    FROM first_era f
    JOIN observation_period q
      ON f.person_id = q.person_id
     AND f.index_date BETWEEN q.observation_period_start_date + 365 AND q.observation_period_end_date
    JOIN observation_period o
      ON f.person_id = o.person_id
     AND f.index_date BETWEEN o.observation_period_start_date AND o.observation_period_end_date
    LEFT JOIN person p ON f.person_id = p.person_id
    LEFT JOIN concept c ON p.gender_concept_id = c.concept_id
),
firsts AS (
    SELECT cohort_definition_id, subject_id, min(cohort_start_date) AS onset
    FROM study_cohort GROUP BY ALL
),
followed AS (
    SELECT u.drug_concept_id, i.cohort_definition_id AS outcome_id, u.gender, u.age_decile,
           coalesce(f.onset <= u.era_end, false) AS is_case,
           CASE WHEN f.onset <= u.era_end THEN f.onset - u.index_date
                ELSE greatest(coalesce(u.era_end - u.index_date, 0), 0) END AS days
    FROM user_rows u
    CROSS JOIN (SELECT DISTINCT cohort_definition_id FROM study_cohort) i
    LEFT JOIN firsts f ON f.cohort_definition_id = i.cohort_definition_id AND f.subject_id = u.person_id
    WHERE f.onset IS NULL OR f.onset > u.index_date
),
rates AS (
    SELECT outcome_id, gender, age_decile,
           coalesce(CAST(count(*) FILTER (WHERE is_case) AS DOUBLE) / nullif(sum(days), 0), 0) AS rate
    FROM followed GROUP BY ALL
)
SELECT f.drug_concept_id AS cohort_definition_id, f.outcome_id AS condition_concept_id,
       count(*) FILTER (WHERE f.is_case) AS observed, sum(f.days * r.rate) AS expected,
       count(*) FILTER (WHERE f.is_case) / nullif(sum(f.days * r.rate), 0) AS ratio
FROM followed f
JOIN rates r ON f.outcome_id = r.outcome_id AND f.gender IS NOT DISTINCT FROM r.gender
 AND f.age_decile IS NOT DISTINCT FROM r.age_decile
GROUP BY ALL
