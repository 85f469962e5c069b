-- live_lap_board: reference statement over the raw tables.
WITH l AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, lap_number ORDER BY fetch_id DESC,
                                                 CASE WHEN isnan(lap_duration) THEN NULL ELSE lap_duration END DESC NULLS LAST,
                                                 coalesce(CAST(is_pit_out_lap AS INTEGER), -1) DESC) AS rn FROM lap_feed) WHERE rn = 1
)
SELECT session_key, driver_number, max(lap_number) AS laps_completed,
       arg_max_null(CASE WHEN isnan(lap_duration) THEN NULL ELSE lap_duration END, lap_number) AS last_lap_time,
       min(CASE WHEN isnan(lap_duration) THEN NULL ELSE lap_duration END) FILTER (WHERE is_pit_out_lap = false) AS best_lap_time
FROM l GROUP BY session_key, driver_number
