-- Manifest of the three reports saved for every cohort of the cohort table.
WITH ids AS (SELECT DISTINCT cohort_definition_id FROM cohort),
stratified AS (
    WITH years AS (
        SELECT DISTINCT CAST(year(observation_period_start_date) AS INTEGER) AS index_year
        FROM observation_period
    ),
    strata AS (
        SELECT p.person_id, c.concept_name AS gender, p.year_of_birth
        FROM person p JOIN concept c ON p.gender_concept_id = c.concept_id
    ),
    members AS (
        SELECT DISTINCT o.person_id, y.index_year
        FROM observation_period o
        JOIN years y
          ON y.index_year >= year(o.observation_period_start_date)
         AND y.index_year <= year(o.observation_period_end_date)
    ),
    population AS (
        SELECT m.index_year, s.gender,
               CAST(trunc((m.index_year - s.year_of_birth) / 10) AS INTEGER) AS age_decile,
               count(*) AS total_count
        FROM members m JOIN strata s ON m.person_id = s.person_id
        GROUP BY ALL
    ),
    ids AS (SELECT DISTINCT cohort_definition_id FROM cohort),
    cases AS (
        SELECT e.cohort_definition_id, CAST(year(e.cohort_start_date) AS INTEGER) AS index_year, s.gender,
               CAST(trunc((year(e.cohort_start_date) - s.year_of_birth) / 10) AS INTEGER) AS age_decile,
               count(DISTINCT e.subject_id) AS person_count
        FROM cohort e JOIN strata s ON e.subject_id = s.person_id
        GROUP BY ALL
    )
    SELECT i.cohort_definition_id, p.index_year, p.gender, p.age_decile,
           CAST(c.person_count AS BIGINT) AS person_count,
           CAST(p.total_count AS BIGINT) AS total_count,
           CAST(c.person_count AS DOUBLE) / CAST(p.total_count AS DOUBLE) AS incidence
    FROM ids i
    CROSS JOIN population p
    LEFT JOIN cases c
      ON c.cohort_definition_id = i.cohort_definition_id
     AND p.index_year = c.index_year AND p.gender = c.gender AND p.age_decile = c.age_decile
    ORDER BY 1, 2, 3, 4
),
screen AS (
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
),
kinds AS (
    SELECT i.cohort_definition_id, 'stratified' AS report_kind,
           (SELECT count(*) FROM stratified s WHERE s.cohort_definition_id = i.cohort_definition_id) AS row_count
    FROM ids i
    UNION ALL
    SELECT i.cohort_definition_id, 'aggregated', 1 FROM ids i
    UNION ALL
    SELECT i.cohort_definition_id, 'drug_outcome_summary',
           (SELECT count(*) FROM screen s WHERE s.condition_concept_id = i.cohort_definition_id)
    FROM ids i
)
SELECT cohort_definition_id, report_kind,
       CAST(cohort_definition_id AS VARCHAR) || '_' || (SELECT cdm_source_name FROM cdm_source)
           || '_' || report_kind || '.csv' AS file_name,
       CAST(row_count AS BIGINT) AS row_count
FROM kinds
