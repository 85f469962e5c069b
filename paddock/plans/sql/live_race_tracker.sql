-- live_race_tracker: reference statement over the raw tables.
WITH races AS (
    SELECT l.session_key, min(c.fetch_id) AS closing
    FROM (SELECT session_key, arg_max(session_type, fetch_id) AS session_type FROM race_sessions GROUP BY session_key) l
         JOIN control_messages c USING (session_key)
    WHERE l.session_type = 'Race' AND c.flag = 'CHEQUERED' GROUP BY l.session_key
),
laps AS (
    SELECT session_key, driver_number, lap_number, arg_max(CASE WHEN NOT isnan(lap_duration) AND NOT is_pit_out_lap THEN lap_duration ELSE -1 END, fetch_id) AS clean
    FROM lap_feed JOIN races USING (session_key) WHERE fetch_id <= closing GROUP BY ALL
),
lap_board AS (SELECT session_key, driver_number, max(lap_number) AS laps_completed, min(clean) FILTER (WHERE clean >= 0) AS best_lap_time FROM laps GROUP BY ALL),
positions AS (
    SELECT session_key, driver_number, arg_max(position, (instant, fetch_id, position)) AS position
    FROM (SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(date AS TIMESTAMPTZ) END AS instant FROM position_feed)
         JOIN races USING (session_key) WHERE fetch_id <= closing AND instant IS NOT NULL GROUP BY ALL
),
stops AS (SELECT session_key, driver_number, count(DISTINCT lap_number) AS pit_stops FROM pit_feed JOIN races USING (session_key) WHERE fetch_id <= closing GROUP BY ALL),
tyres AS (
    SELECT session_key, driver_number, compound FROM (
        SELECT s.*, row_number() OVER (PARTITION BY session_key, driver_number ORDER BY stint_number DESC, fetch_id DESC) AS rn
        FROM stint_feed s JOIN races USING (session_key) WHERE fetch_id <= closing) WHERE rn = 1
)
SELECT session_key, driver_number, position, coalesce(laps_completed, 0) AS laps_completed, best_lap_time, coalesce(pit_stops, 0) AS pit_stops, upper(compound) AS compound
FROM lap_board FULL JOIN positions USING (session_key, driver_number) LEFT JOIN stops USING (session_key, driver_number) LEFT JOIN tyres USING (session_key, driver_number)
