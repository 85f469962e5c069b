-- format_timing_columns: reference statement over the raw tables.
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
gaps AS (
    SELECT session_key, driver_number, lap_number,
           (e - min(e) OVER (PARTITION BY session_key, lap_number)) / 1000000.0 AS gap_to_leader
    FROM (
        SELECT *, epoch_us(date_start) + CAST(round(lap_duration * 1000000) AS BIGINT) AS e FROM silver_laps
    )
),
f AS (
    SELECT g.session_key, g.driver_number, g.lap_number, CAST(round(l.lap_duration * 1000) AS BIGINT) AS ms,
           CAST(round(g.gap_to_leader * 1000) AS BIGINT) AS gms
    FROM gaps g JOIN silver_laps l USING (session_key, driver_number, lap_number)
)
SELECT session_key, driver_number, lap_number,
       CASE WHEN ms IS NULL THEN '-' WHEN ms >= 60000 THEN printf('%d:%02d.%03d', ms // 60000, (ms % 60000) // 1000, ms % 1000)
            ELSE printf('%d.%03d', ms // 1000, ms % 1000) END AS lap_text,
       CASE WHEN gms IS NULL THEN '-' WHEN gms = 0 THEN 'LEADER' ELSE printf('+%d.%03d', gms // 1000, gms % 1000) END AS gap_text
FROM f
