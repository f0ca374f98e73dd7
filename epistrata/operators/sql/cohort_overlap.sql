-- People in both cohorts of every pair, and which cohort they enter first.
WITH firsts AS (
    SELECT cohort_definition_id AS id, subject_id, min(cohort_start_date) AS entry
    FROM study_cohort GROUP BY ALL
),
sizes AS (SELECT id, count(*) AS persons FROM firsts GROUP BY ALL)
SELECT a.id AS cohort_definition_id_a, b.id AS cohort_definition_id_b, x.persons AS persons_a, y.persons AS persons_b,
       count(*) AS persons_both, count(*) FILTER (WHERE a.entry < b.entry) AS a_first,
       count(*) FILTER (WHERE a.entry = b.entry) AS same_day, count(*) FILTER (WHERE a.entry > b.entry) AS b_first,
       CAST(count(*) AS DOUBLE) / (x.persons + y.persons - count(*)) AS overlap
FROM firsts a
JOIN firsts b ON a.subject_id = b.subject_id AND a.id < b.id
JOIN sizes x ON a.id = x.id
JOIN sizes y ON b.id = y.id
GROUP BY a.id, b.id, x.persons, y.persons
