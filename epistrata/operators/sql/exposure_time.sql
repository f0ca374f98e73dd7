-- Per drug: new-user follow-up rows and uncensored per-protocol and intent-to-treat person-years.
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
)
SELECT drug_concept_id AS cohort_definition_id,
       CAST(count(*) AS BIGINT) AS num_persons,
       CAST(sum(date_diff('day', index_date, era_end)) AS DOUBLE) / 365.25 AS pt_pp_post,
       CAST(sum(date_diff('day', index_date, period_end)) AS DOUBLE) / 365.25 AS pt_itt_post
FROM user_rows
GROUP BY drug_concept_id
