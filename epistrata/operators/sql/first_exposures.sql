-- Earliest era of each mapped drug for each person, ties to the earliest end with NULL last.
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
)
SELECT person_id AS subject_id, drug_concept_id AS cohort_definition_id,
       index_date AS cohort_start_date, era_end AS cohort_end_date
FROM first_era
