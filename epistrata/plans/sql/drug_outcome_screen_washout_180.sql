-- Drug-outcome summary with every cohort of the cohort table as the outcome, new users needing
-- only 180 days of prior observation. Rows of people without a given outcome count as at risk for it.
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
     AND f.index_date >= o.observation_period_start_date + 180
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
    SELECT subject_id AS person_id, cohort_definition_id AS outcome_id, min(cohort_start_date) AS onset
    FROM cohort
    GROUP BY subject_id, cohort_definition_id
),
outcome_ids AS (SELECT DISTINCT outcome_id FROM onsets),
pairs AS (
    SELECT r.*, i.outcome_id, o.onset
    FROM user_rows r
    CROSS JOIN outcome_ids i
    LEFT JOIN onsets o ON o.person_id = r.person_id AND o.outcome_id = i.outcome_id
),
risk AS (
    SELECT r.drug_concept_id, r.outcome_id,
           count(*) FILTER (WHERE r.onset IS NULL OR r.onset > r.index_date) AS num_persons_pp_risk,
           count(*) FILTER (WHERE r.onset > r.index_date AND r.onset <= r.era_end) AS num_persons_post_pp,
           CAST(sum(CASE WHEN r.onset <= r.index_date THEN 0
                         WHEN r.onset > r.index_date AND r.onset <= r.era_end THEN date_diff('day', r.index_date, r.onset)
                         ELSE date_diff('day', r.index_date, r.era_end) END) AS DOUBLE) / 365.25 AS pt_pp,
           count(*) FILTER (WHERE r.onset > r.index_date AND r.onset <= r.period_end) AS num_persons_post_itt,
           CAST(sum(CASE WHEN r.onset <= r.index_date THEN 0
                         WHEN r.onset > r.index_date AND r.onset <= r.period_end THEN date_diff('day', r.index_date, r.onset)
                         ELSE date_diff('day', r.index_date, r.period_end) END) AS DOUBLE) / 365.25 AS pt_itt
    FROM pairs r
    GROUP BY r.drug_concept_id, r.outcome_id
    HAVING count(r.onset) > 0
)
SELECT r.drug_concept_id AS cohort_definition_id,
       c.concept_name AS drug_cohort_definition_name,
       r.outcome_id AS condition_concept_id,
       CAST(r.num_persons_pp_risk AS BIGINT) AS num_persons_pp_risk,
       CAST(r.num_persons_post_pp AS BIGINT) AS num_persons_post_pp,
       r.pt_pp,
       1000.0::DOUBLE * num_persons_post_pp
           / CASE WHEN num_persons_pp_risk > 0 THEN num_persons_pp_risk ELSE 1 END AS ip_pp_1000pp,
       1000.0::DOUBLE * num_persons_post_pp
           / CASE WHEN pt_pp > 0 THEN pt_pp ELSE 0.001::DOUBLE END AS ir_pp_1000pp,
       CAST(r.num_persons_post_itt AS BIGINT) AS num_persons_post_itt,
       r.pt_itt,
       1000.0::DOUBLE * num_persons_post_itt
           / CASE WHEN num_persons_pp_risk > 0 THEN num_persons_pp_risk ELSE 1 END AS ip_itt_1000pp,
       1000.0::DOUBLE * num_persons_post_itt
           / CASE WHEN pt_itt > 0 THEN pt_itt ELSE 0.001::DOUBLE END AS ir_itt_1000pp
FROM risk r
JOIN concept c ON r.drug_concept_id = c.concept_id
