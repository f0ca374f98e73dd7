-- Calendar years in which at least one observation period starts.
SELECT DISTINCT CAST(year(observation_period_start_date) AS INTEGER) AS index_year
FROM observation_period
