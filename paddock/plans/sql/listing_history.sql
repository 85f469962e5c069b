-- listing_history: reference statement over the raw tables.
WITH told AS (
    SELECT *, lag(fetch_id) OVER w IS NULL AS first, list_filter([
               CASE WHEN circuit_key IS DISTINCT FROM lag(circuit_key) OVER w THEN 'circuit_key' END,
               CASE WHEN circuit_short_name IS DISTINCT FROM lag(circuit_short_name) OVER w THEN 'circuit_short_name' END,
               CASE WHEN country_code IS DISTINCT FROM lag(country_code) OVER w THEN 'country_code' END,
               CASE WHEN country_key IS DISTINCT FROM lag(country_key) OVER w THEN 'country_key' END,
               CASE WHEN country_name IS DISTINCT FROM lag(country_name) OVER w THEN 'country_name' END,
               CASE WHEN date_end IS DISTINCT FROM lag(date_end) OVER w THEN 'date_end' END,
               CASE WHEN date_start IS DISTINCT FROM lag(date_start) OVER w THEN 'date_start' END,
               CASE WHEN gmt_offset IS DISTINCT FROM lag(gmt_offset) OVER w THEN 'gmt_offset' END,
               CASE WHEN location IS DISTINCT FROM lag(location) OVER w THEN 'location' END,
               CASE WHEN meeting_key IS DISTINCT FROM lag(meeting_key) OVER w THEN 'meeting_key' END,
               CASE WHEN series IS DISTINCT FROM lag(series) OVER w THEN 'series' END,
               CASE WHEN session_name IS DISTINCT FROM lag(session_name) OVER w THEN 'session_name' END,
               CASE WHEN session_type IS DISTINCT FROM lag(session_type) OVER w THEN 'session_type' END,
               CASE WHEN year IS DISTINCT FROM lag(year) OVER w THEN 'year' END], lambda x: x IS NOT NULL) AS changes
    FROM race_sessions WINDOW w AS (PARTITION BY session_key ORDER BY fetch_id)
)
SELECT session_key, CAST(row_number() OVER w AS INTEGER) AS version, fetch_id AS valid_from, lead(fetch_id) OVER w AS valid_to,
       CASE WHEN regexp_full_match(date_start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(date_start AS TIMESTAMPTZ)) END AS date_start,
       CASE WHEN regexp_full_match(date_end, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(date_end AS TIMESTAMPTZ)) END AS date_end,
       CASE WHEN first THEN [] ELSE changes END AS changed
FROM told WHERE first OR len(changes) > 0 WINDOW w AS (PARTITION BY session_key ORDER BY fetch_id)
