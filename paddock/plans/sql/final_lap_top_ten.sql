-- final_lap_top_ten: reference statement over the raw tables.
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
pc AS (
    SELECT pc.* FROM position_changes pc JOIN ses USING (session_key) WHERE ses.session_type = 'Race'
),
last AS (SELECT session_key, max(lap_number) AS last_lap FROM pc GROUP BY session_key),
cars AS (
    SELECT c.session_key, c.driver_number, l.last_lap, coalesce(f.position, 99) AS final_position
    FROM (SELECT DISTINCT session_key, driver_number FROM pc) c
    JOIN last l USING (session_key)
    LEFT JOIN pc f ON f.session_key = c.session_key AND f.driver_number = c.driver_number AND f.lap_number = l.last_lap
)
SELECT session_key, rank, driver_number, final_position, last_lap FROM (
    SELECT *, row_number() OVER (PARTITION BY session_key ORDER BY final_position, driver_number) AS rank FROM cars
) WHERE rank <= 10
