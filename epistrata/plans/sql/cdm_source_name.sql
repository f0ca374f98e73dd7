-- The data source name exactly as stored.
SELECT cdm_source_name FROM cdm_source
