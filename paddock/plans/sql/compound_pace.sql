-- compound_pace: reference statement over the raw tables.
WITH ses AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key ORDER BY fetch_id DESC) AS rn FROM race_sessions
    ) WHERE rn = 1
),
silver_laps AS (
    SELECT l.session_key, l.driver_number, l.lap_number, ses.year, CASE WHEN regexp_full_match(l.date_start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(l.date_start AS TIMESTAMPTZ)) END AS date_start,
           CASE WHEN isnan(l.lap_duration) THEN NULL ELSE l.lap_duration END AS lap_duration, CASE WHEN isnan(l.duration_sector_1) THEN NULL ELSE l.duration_sector_1 END AS duration_sector_1,
           CASE WHEN isnan(l.duration_sector_2) THEN NULL ELSE l.duration_sector_2 END AS duration_sector_2, CASE WHEN isnan(l.duration_sector_3) THEN NULL ELSE l.duration_sector_3 END AS duration_sector_3,
           l.i1_speed, l.i2_speed, l.st_speed, l.is_pit_out_lap,
           l.segments_sector_1, l.segments_sector_2, l.segments_sector_3
    FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, lap_number ORDER BY fetch_id DESC) AS rn
        FROM lap_feed
    ) l JOIN ses USING (session_key)
    WHERE l.rn = 1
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
lap_analysis AS (
    SELECT * FROM (
        SELECT l.session_key, l.driver_number, l.lap_number, l.year, l.lap_duration, l.duration_sector_1, l.duration_sector_2,
               l.duration_sector_3, l.i1_speed, l.i2_speed, l.st_speed, l.is_pit_out_lap, s.compound, s.stint_number,
               s.tyre_age_at_start + l.lap_number - s.lap_start AS tyre_age,
               row_number() OVER (PARTITION BY l.session_key, l.driver_number, l.lap_number ORDER BY s.stint_number DESC) AS rn
        FROM silver_laps l JOIN silver_stints s
          ON l.session_key = s.session_key AND l.driver_number = s.driver_number
         AND s.lap_end IS NOT NULL AND l.lap_number >= s.lap_start AND l.lap_number < s.lap_end
    ) WHERE rn = 1
)
SELECT session_key, compound, count(*) AS laps, min(lap_duration) AS best_lap, avg(lap_duration) AS mean_lap,
       CASE WHEN min(tyre_age) <> max(tyre_age) THEN regr_slope(lap_duration, tyre_age) END AS slope
FROM lap_analysis WHERE lap_duration IS NOT NULL AND coalesce(is_pit_out_lap, false) = false AND compound IS NOT NULL
GROUP BY session_key, compound
