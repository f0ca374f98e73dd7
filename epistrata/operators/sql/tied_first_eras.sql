-- Person-drug pairs whose earliest eras tie on start date but hold at least two distinct end
-- values, a NULL end counting as a value of its own.
WITH firsts AS (
    SELECT person_id, drug_concept_id, min(drug_era_start_date) AS drug_era_start_date
    FROM drug_era
    WHERE drug_concept_id > 0
    GROUP BY person_id, drug_concept_id
)
SELECT e.person_id, e.drug_concept_id, e.drug_era_start_date,
       CAST(count(*) AS BIGINT) AS tied_eras,
       min(e.drug_era_end_date) AS earliest_end,
       max(e.drug_era_end_date) AS latest_end
FROM drug_era e
JOIN firsts f
  ON e.person_id = f.person_id AND e.drug_concept_id = f.drug_concept_id
 AND e.drug_era_start_date = f.drug_era_start_date
GROUP BY e.person_id, e.drug_concept_id, e.drug_era_start_date
HAVING count(DISTINCT e.drug_era_end_date) + max(CASE WHEN e.drug_era_end_date IS NULL THEN 1 ELSE 0 END) >= 2
