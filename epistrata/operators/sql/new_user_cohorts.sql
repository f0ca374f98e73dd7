-- First eras starting at least 365 days into an observation period, one row per qualifying period.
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
)
SELECT person_id AS subject_id, drug_concept_id AS cohort_definition_id,
       index_date AS cohort_start_date, era_end AS cohort_end_date
FROM new_users
