-- target_session_rows: reference statement over the raw tables.
WITH ses AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key ORDER BY fetch_id DESC) AS rn FROM race_sessions
    ) WHERE rn = 1
)
SELECT fetch_id, session_key, driver_number, lap_number, date_start, lap_duration
FROM lap_feed WHERE session_key IN (SELECT session_key FROM ses WHERE session_type IN ('Race', 'Qualifying', 'Sprint'))
