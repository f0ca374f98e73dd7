-- Distinct people with any entry in cohort 1771.
SELECT CAST(count(DISTINCT subject_id) AS BIGINT) AS person_count
FROM cohort
WHERE cohort_definition_id = 1771
