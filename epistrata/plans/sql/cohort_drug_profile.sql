-- Members of each cohort who take a drug in the year before and the year after their first entry.
WITH firsts AS (
    SELECT cohort_definition_id, subject_id AS person_id, min(cohort_start_date) AS entry
    FROM cohort GROUP BY ALL
),
members AS (
    SELECT f.* FROM firsts f
    WHERE EXISTS (
        SELECT 1 FROM observation_period o
        WHERE o.person_id = f.person_id
          AND f.entry BETWEEN o.observation_period_start_date + 365 AND o.observation_period_end_date)
),
eras AS (
    SELECT person_id, drug_concept_id, drug_era_start_date AS first_day,
           CASE WHEN drug_era_end_date >= drug_era_start_date THEN drug_era_end_date
                ELSE drug_era_start_date END AS last_day
    FROM drug_era WHERE drug_concept_id > 0
),
taken AS (
    SELECT m.cohort_definition_id, e.drug_concept_id, m.person_id,
           bool_or(e.first_day <= m.entry - 1 AND e.last_day >= m.entry - 365) AS before,
           bool_or(e.first_day <= m.entry + 364 AND e.last_day >= m.entry) AS after
    FROM members m JOIN eras e ON m.person_id = e.person_id
    GROUP BY ALL
),
sizes AS (SELECT cohort_definition_id, count(*) AS members FROM members GROUP BY ALL)
SELECT t.cohort_definition_id, t.drug_concept_id, c.concept_name AS drug_name, s.members,
       count(*) FILTER (WHERE t.before) AS persons_before, count(*) FILTER (WHERE t.after) AS persons_after,
       CAST(count(*) FILTER (WHERE t.before) AS DOUBLE) / s.members AS share_before,
       CAST(count(*) FILTER (WHERE t.after) AS DOUBLE) / s.members AS share_after
FROM taken t
JOIN sizes s ON t.cohort_definition_id = s.cohort_definition_id
LEFT JOIN concept c ON t.drug_concept_id = c.concept_id
WHERE t.before OR t.after
GROUP BY t.cohort_definition_id, t.drug_concept_id, c.concept_name, s.members
