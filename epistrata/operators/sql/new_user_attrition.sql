-- Per drug: people with a first era, how many pass the 365-day washout, and the follow-up rows
-- they produce.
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
per_era AS (
    SELECT f.person_id, f.drug_concept_id,
           (SELECT count(*) FROM observation_period o
             WHERE o.person_id = f.person_id
               AND f.index_date >= o.observation_period_start_date + 365
               AND f.index_date <= o.observation_period_end_date) AS qualifying,
           (SELECT count(*) FROM observation_period o
             WHERE o.person_id = f.person_id
               AND f.index_date >= o.observation_period_start_date
               AND f.index_date <= o.observation_period_end_date) AS containing
    FROM first_era f
)
SELECT drug_concept_id,
       CAST(count(*) AS BIGINT) AS first_users,
       CAST(count(DISTINCT person_id) FILTER (WHERE qualifying > 0) AS BIGINT) AS new_users,
       CAST(sum(qualifying * containing) AS BIGINT) AS follow_up_rows
FROM per_era
GROUP BY drug_concept_id
