-- dedup_by_key: reference statement over the raw tables.
WITH d AS (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, stint_number ORDER BY fetch_id DESC) AS rn FROM stint_feed)
SELECT session_key, driver_number, stint_number, fetch_id, meeting_key, lap_start, lap_end, compound, tyre_age_at_start FROM d WHERE rn = 1
