-- Rows breaking the assumptions the analyses rely on, per table and check; all ten checks.
WITH valid AS (
    SELECT * FROM observation_period
    WHERE observation_period_start_date IS NOT NULL
      AND observation_period_end_date IS NOT NULL
      AND observation_period_start_date <= observation_period_end_date
),
overlapping AS (
    SELECT DISTINCT a.observation_period_id
    FROM valid a
    JOIN valid b
      ON a.person_id = b.person_id
     AND a.observation_period_id <> b.observation_period_id
     AND a.observation_period_start_date <= b.observation_period_end_date
     AND b.observation_period_start_date <= a.observation_period_end_date
)
SELECT 'person' AS table_name, 'gender_not_in_concept' AS check_name,
       CAST((SELECT count(*) FROM person p
             WHERE p.gender_concept_id IS NULL
                OR NOT EXISTS (SELECT 1 FROM concept c WHERE c.concept_id = p.gender_concept_id))
            AS BIGINT) AS violating_rows
UNION ALL SELECT 'person', 'null_year_of_birth',
       (SELECT count(*) FROM person WHERE year_of_birth IS NULL)
UNION ALL SELECT 'observation_period', 'null_date',
       (SELECT count(*) FROM observation_period
        WHERE observation_period_start_date IS NULL OR observation_period_end_date IS NULL)
UNION ALL SELECT 'observation_period', 'end_before_start',
       (SELECT count(*) FROM observation_period
        WHERE observation_period_end_date < observation_period_start_date)
UNION ALL SELECT 'observation_period', 'overlapping', (SELECT count(*) FROM overlapping)
UNION ALL SELECT 'drug_era', 'unmapped_drug',
       (SELECT count(*) FROM drug_era WHERE drug_concept_id IS NULL OR drug_concept_id <= 0)
UNION ALL SELECT 'drug_era', 'null_end',
       (SELECT count(*) FROM drug_era WHERE drug_era_end_date IS NULL)
UNION ALL SELECT 'drug_era', 'end_before_start',
       (SELECT count(*) FROM drug_era WHERE drug_era_end_date < drug_era_start_date)
UNION ALL SELECT 'cohort', 'subject_not_in_person',
       (SELECT count(*) FROM cohort e
        WHERE NOT EXISTS (SELECT 1 FROM person p WHERE p.person_id = e.subject_id))
UNION ALL SELECT 'cohort', 'repeated_row',
       (SELECT count(*) FROM cohort) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cohort))
