-- Mapped drug ids used in drug_era with no concept row.
SELECT e.drug_concept_id,
       CAST(count(*) AS BIGINT) AS era_rows,
       CAST(count(DISTINCT e.person_id) AS BIGINT) AS persons
FROM drug_era e
WHERE e.drug_concept_id > 0
  AND NOT EXISTS (SELECT 1 FROM concept c WHERE c.concept_id = e.drug_concept_id)
GROUP BY e.drug_concept_id
