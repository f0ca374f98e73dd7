-- Each entry of cohort 1771 with its index year, gender name and age decile at that year.
SELECT e.subject_id, e.cohort_start_date,
       CAST(year(e.cohort_start_date) AS INTEGER) AS index_year,
       c.concept_name AS gender,
       CAST(trunc((year(e.cohort_start_date) - p.year_of_birth) / 10) AS INTEGER) AS age_decile
FROM cohort e
JOIN person p ON e.subject_id = p.person_id
JOIN concept c ON p.gender_concept_id = c.concept_id
WHERE e.cohort_definition_id = 1771
