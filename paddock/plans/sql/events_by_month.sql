-- events_by_month: reference statement over the raw tables.
WITH ses AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key ORDER BY fetch_id DESC) AS rn FROM race_sessions
    ) WHERE rn = 1
),
silver_sessions AS (
    SELECT session_key, meeting_key, series, year, circuit_key, country_key, session_type, session_name,
           CASE WHEN regexp_full_match(date_start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(date_start AS TIMESTAMPTZ)) END AS date_start, CASE WHEN regexp_full_match(date_end, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(date_end AS TIMESTAMPTZ)) END AS date_end,
           circuit_short_name, country_code, country_name, location, gmt_offset
    FROM ses
)
SELECT series, year, month, count(*) AS events, list(circuit_key ORDER BY race_start, circuit_key) AS circuit_keys FROM (
    SELECT series, year, coalesce(circuit_key, 0) AS circuit_key, min(date_start) AS race_start,
           CAST(date_trunc('month', min(date_start)) AS DATE) AS month
    FROM silver_sessions
    WHERE (session_name IS NULL OR session_name NOT IN ('Day 1', 'Day 2', 'Day 3')) AND session_type = 'Race'
    GROUP BY series, year, coalesce(circuit_key, 0)
    HAVING min(date_start) IS NOT NULL
) GROUP BY series, year, month
