-- localise_session_times: reference statement over the raw tables.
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
SELECT session_key, strftime(timezone('Asia/Seoul', timezone('UTC', date_start)), '%H:%M') AS local_time,
       strftime(timezone('Asia/Seoul', timezone('UTC', date_start)), '%a') AS weekday,
       CAST(timezone('Asia/Seoul', timezone('UTC', date_start)) AS DATE) AS local_date
FROM silver_sessions WHERE date_start IS NOT NULL
