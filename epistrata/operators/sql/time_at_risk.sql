-- People at risk, cases and person-years of outcome 1771 per drug, per protocol and intent to
-- treat, before names and rates; drugs missing from concept included.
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
),
risk AS (
    SELECT r.drug_concept_id,
           count(*) FILTER (WHERE o.onset IS NULL OR o.onset > r.index_date) AS num_persons_pp_risk,
           count(*) FILTER (WHERE o.onset > r.index_date AND o.onset <= r.era_end) AS num_persons_post_pp,
           CAST(sum(CASE WHEN o.onset <= r.index_date THEN 0
                WHEN o.onset > r.index_date AND o.onset <= r.era_end THEN date_diff('day', r.index_date, o.onset)
                ELSE date_diff('day', r.index_date, r.era_end) END) AS DOUBLE) / 365.25 AS pt_pp,
           count(*) FILTER (WHERE o.onset > r.index_date AND o.onset <= r.period_end) AS num_persons_post_itt,
           CAST(sum(CASE WHEN o.onset <= r.index_date THEN 0
                WHEN o.onset > r.index_date AND o.onset <= r.period_end THEN date_diff('day', r.index_date, o.onset)
                ELSE date_diff('day', r.index_date, r.period_end) END) AS DOUBLE) / 365.25 AS pt_itt,
           count(o.onset) AS rows_with_onset
    FROM user_rows r
    LEFT JOIN onsets o ON r.person_id = o.person_id
    GROUP BY r.drug_concept_id
    HAVING count(o.onset) > 0
)
SELECT r.drug_concept_id AS cohort_definition_id,
       CAST(1771 AS BIGINT) AS condition_concept_id,
       CAST(r.num_persons_pp_risk AS BIGINT) AS num_persons_pp_risk,
       CAST(r.num_persons_post_pp AS BIGINT) AS num_persons_post_pp,
       r.pt_pp,
       CAST(r.num_persons_post_itt AS BIGINT) AS num_persons_post_itt,
       r.pt_itt
FROM risk r
