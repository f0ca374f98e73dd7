-- Disjoint observed spans per person: unusable periods left out, ends cut at the release date,
-- overlapping and adjacent periods joined.
WITH usable AS (
    SELECT o.observation_period_id, o.person_id, o.observation_period_start_date AS first_day,
           least(o.observation_period_end_date, s.cdm_release_date) AS last_day
    FROM observation_period o CROSS JOIN cdm_source s
    WHERE o.observation_period_end_date >= o.observation_period_start_date
      AND o.observation_period_start_date <= s.cdm_release_date
),
-- A period opens a span if no other period of the person holds the day before it or its own first
-- day from an earlier start; of periods starting together, the one with the smallest id opens.
opening AS (
    SELECT * FROM usable u
    WHERE NOT EXISTS (
        SELECT 1 FROM usable e
        WHERE e.person_id = u.person_id
          AND e.first_day < u.first_day AND e.last_day >= u.first_day - 1)
    QUALIFY row_number() OVER (PARTITION BY person_id, first_day ORDER BY observation_period_id) = 1
),
spans AS (
    SELECT person_id, first_day,
           lead(first_day, 1, DATE '9999-12-31') OVER (PARTITION BY person_id ORDER BY first_day) AS next_first_day
    FROM opening
)
SELECT min(u.observation_period_id) AS observation_period_id, u.person_id,
       s.first_day AS observation_period_start_date, max(u.last_day) AS observation_period_end_date,
       count(*) AS source_periods
FROM spans s JOIN usable u
  ON u.person_id = s.person_id AND u.first_day >= s.first_day AND u.first_day < s.next_first_day
GROUP BY u.person_id, s.first_day
