-- Entries of cohort 1771 whose entry year lies between 2010 and 2016, kept as stored.
SELECT cohort_definition_id, subject_id, cohort_start_date, cohort_end_date
FROM cohort
WHERE cohort_definition_id = 1771
  AND year(cohort_start_date) BETWEEN 2010 AND 2016
