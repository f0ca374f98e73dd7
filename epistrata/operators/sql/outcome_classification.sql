-- Follow-up rows of people with a cohort 1771 entry, flagged as prior outcome, per-protocol case or
-- intent-to-treat case.
WITH first_era AS (
    SELECT person_id, drug_concept_id, drug_era_start_date AS index_date, drug_era_end_date AS era_end
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY person_id, drug_concept_id
                   ORDER BY drug_era_start_date, drug_era_end_date NULLS LAST) AS rn
        FROM drug_era
        WHERE drug_concept_id > 0
    )
    WHERE rn = 1
),
new_users AS (
    SELECT f.*
    FROM first_era f
    JOIN observation_period o
      ON f.person_id = o.person_id
     AND f.index_date >= o.observation_period_start_date + 365
     AND f.index_date <= o.observation_period_end_date
),
user_rows AS (
    SELECT u.person_id, u.drug_concept_id, u.index_date, u.era_end,
           o.observation_period_end_date AS period_end
    FROM new_users u
    JOIN observation_period o
      ON u.person_id = o.person_id
     AND u.index_date >= o.observation_period_start_date
     AND u.index_date <= o.observation_period_end_date
),
onsets AS (
    SELECT subject_id AS person_id, min(cohort_start_date) AS onset
    FROM cohort
    WHERE cohort_definition_id = 1771
    GROUP BY subject_id
)
SELECT r.person_id AS subject_id, r.drug_concept_id AS cohort_definition_id,
       r.index_date AS cohort_start_date, r.era_end AS cohort_end_date,
       r.period_end AS observation_period_end_date, o.onset AS condition_start_date,
       o.onset <= r.index_date AS prior_outcome,
       coalesce(o.onset > r.index_date AND o.onset <= r.era_end, false) AS pp_case,
       coalesce(o.onset > r.index_date AND o.onset <= r.period_end, false) AS itt_case
FROM user_rows r
JOIN onsets o ON r.person_id = o.person_id
