-- undercut_overcut: reference statement over the raw tables.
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
),
silver_position AS (
    SELECT p.session_key, p.driver_number, p.d AS date, ses.year, p.position
    FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, d ORDER BY fetch_id DESC, position DESC) AS rn
        FROM (SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(date AS TIMESTAMPTZ)) END AS d FROM position_feed) WHERE d IS NOT NULL
    ) p JOIN ses USING (session_key)
    WHERE p.rn = 1
),
position_changes AS (
    SELECT session_key, driver_number, lap_number, position, year FROM (
        SELECT l.session_key, l.driver_number, l.lap_number, p.position, l.year,
               row_number() OVER (PARTITION BY l.session_key, l.driver_number, l.lap_number ORDER BY p.date DESC) AS rn
        FROM silver_laps l JOIN silver_position p
          ON l.session_key = p.session_key AND l.driver_number = p.driver_number AND p.date <= l.date_start
        WHERE l.date_start IS NOT NULL
    ) WHERE rn = 1
),
stops AS (
    SELECT p.session_key, p.driver_number, p.lap_number FROM silver_pit p JOIN ses USING (session_key)
    WHERE ses.session_type = 'Race' AND ses.session_name = 'Race'
),
pairs AS (
    SELECT a.session_key, a.driver_number AS ca, b.driver_number AS cb, a.lap_number AS la, b.lap_number AS lb,
           least(a.lap_number, b.lap_number) - 1 AS before, greatest(a.lap_number, b.lap_number) + 1 AS after
    FROM stops a JOIN stops b ON a.session_key = b.session_key AND a.driver_number <> b.driver_number
     AND abs(a.lap_number - b.lap_number) BETWEEN 1 AND 3
)
SELECT p.session_key, p.ca AS trailing_driver, p.cb AS leading_driver, p.la AS trailing_stop_lap, p.lb AS leading_stop_lap,
       CASE WHEN a2.position < b2.position AND p.la < p.lb THEN 'undercut'
            WHEN a2.position < b2.position AND p.la > p.lb THEN 'overcut' ELSE 'failed' END AS outcome
FROM pairs p
JOIN position_changes a1 ON a1.session_key = p.session_key AND a1.driver_number = p.ca AND a1.lap_number = p.before
JOIN position_changes b1 ON b1.session_key = p.session_key AND b1.driver_number = p.cb AND b1.lap_number = p.before
JOIN position_changes a2 ON a2.session_key = p.session_key AND a2.driver_number = p.ca AND a2.lap_number = p.after
JOIN position_changes b2 ON b2.session_key = p.session_key AND b2.driver_number = p.cb AND b2.lap_number = p.after
WHERE a1.position = b1.position + 1
