-- Earliest entry of each person into cohort 1771.
SELECT subject_id AS person_id, CAST(1771 AS BIGINT) AS condition_concept_id,
       min(cohort_start_date) AS condition_start_date
FROM cohort
WHERE cohort_definition_id = 1771
GROUP BY subject_id
