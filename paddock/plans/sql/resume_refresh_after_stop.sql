-- resume_refresh_after_stop: reference statement over the raw tables.
WITH ses AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key ORDER BY fetch_id DESC) AS rn FROM race_sessions
    ) WHERE rn = 1
),
l AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, lap_number ORDER BY fetch_id DESC) AS rn FROM lap_feed) WHERE rn = 1
)
SELECT l.session_key, l.driver_number, l.lap_number, CASE WHEN isnan(l.lap_duration) THEN NULL ELSE l.lap_duration END AS lap_duration, l.fetch_id
FROM l JOIN ses USING (session_key)
