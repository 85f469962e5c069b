-- gold_pit_strategy: reference statement over the raw tables.
WITH ses AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key ORDER BY fetch_id DESC) AS rn FROM race_sessions
    ) WHERE rn = 1
),
silver_stints AS (
    SELECT s.session_key, s.driver_number, s.stint_number, ses.year, s.lap_start, s.lap_end, upper(s.compound) AS compound,
           s.tyre_age_at_start, s.lap_end - s.lap_start AS stint_laps
    FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, stint_number ORDER BY fetch_id DESC) AS rn
        FROM stint_feed
    ) s JOIN ses USING (session_key)
    WHERE s.rn = 1
),
silver_pit AS (
    SELECT p.session_key, p.driver_number, p.lap_number, ses.year, p.d AS date,
           coalesce(p.pit_duration, p.lane_duration, p.stop_duration) AS pit_duration_seconds
    FROM (
        SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(date AS TIMESTAMPTZ)) END AS d,
               row_number() OVER (PARTITION BY session_key, driver_number, lap_number
                                  ORDER BY fetch_id DESC, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(date AS TIMESTAMPTZ)) END DESC NULLS LAST, pit_duration DESC NULLS LAST,
                                           lane_duration DESC NULLS LAST, stop_duration DESC NULLS LAST) AS rn
        FROM pit_feed
    ) p JOIN ses USING (session_key)
    WHERE p.rn = 1
)
SELECT s.session_key, s.driver_number, s.stint_number, s.year, s.compound, s.lap_start, s.lap_end, s.stint_laps,
       s.tyre_age_at_start, p.pit_duration_seconds, p.lap_number AS pit_lap
FROM silver_stints s LEFT JOIN silver_pit p
  ON s.session_key = p.session_key AND s.driver_number = p.driver_number AND p.lap_number = s.lap_start
WHERE p.lap_number IS NOT NULL OR s.stint_number = 1
