-- next_race: reference statement over the raw tables.
WITH ses AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key ORDER BY fetch_id DESC) AS rn FROM race_sessions
    ) WHERE rn = 1
),
silver_sessions AS (
    SELECT session_key, meeting_key, series, year, circuit_key, country_key, session_type, session_name,
           CASE WHEN regexp_full_match(date_start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(date_start AS TIMESTAMPTZ)) END AS date_start, CASE WHEN regexp_full_match(date_end, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(date_end AS TIMESTAMPTZ)) END AS date_end,
           circuit_short_name, country_code, country_name, location, gmt_offset
    FROM ses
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
now_ AS (SELECT max(date_start) AS t FROM silver_laps),
ev AS (
    SELECT *, coalesce(circuit_key, 0) AS event_circuit FROM silver_sessions
    WHERE session_name IS NULL OR session_name NOT IN ('Day 1', 'Day 2', 'Day 3')
),
rs AS (
    SELECT series, year, event_circuit AS circuit_key, min(date_start) AS race_start FROM ev WHERE session_type = 'Race'
    GROUP BY ALL HAVING min(date_start) IS NOT NULL
),
labels AS (
    SELECT series, year, event_circuit AS circuit_key, circuit_short_name, country_name FROM (
        SELECT *, row_number() OVER (PARTITION BY series, year, event_circuit ORDER BY date_start ASC NULLS LAST, session_key) AS rn FROM ev
    ) WHERE rn = 1
)
SELECT r.series, r.year, r.circuit_key, r.race_start, l.circuit_short_name, l.country_name FROM (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY race_start, circuit_key) AS rn
    FROM rs WHERE race_start > (SELECT t FROM now_)
) r LEFT JOIN labels l USING (series, year, circuit_key) WHERE r.rn = 1
