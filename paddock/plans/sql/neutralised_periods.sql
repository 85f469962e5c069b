-- neutralised_periods: reference statement over the raw tables.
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
silver_race_control AS (
    SELECT m.session_key, m.d AS date, m.message, ses.year, m.driver_number, m.lap_number, m.sector, m.category, m.flag, m.scope
    FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key, d, message
                                     ORDER BY fetch_id DESC, category ASC NULLS LAST, flag ASC NULLS LAST, scope ASC NULLS LAST,
                                              driver_number ASC NULLS LAST, lap_number ASC NULLS LAST, sector ASC NULLS LAST) AS rn
        FROM (SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(date AS TIMESTAMPTZ)) END AS d FROM control_messages)
    ) m JOIN ses USING (session_key)
    WHERE m.rn = 1
),
ev AS (
    SELECT session_key, 'SC' AS kind, date, lap_number, CASE WHEN upper(trim(message)) = 'SAFETY CAR DEPLOYED' THEN 0 ELSE 1 END AS e, message
    FROM silver_race_control WHERE date IS NOT NULL AND upper(trim(message)) IN ('SAFETY CAR DEPLOYED', 'SAFETY CAR IN THIS LAP')
    UNION ALL
    SELECT session_key, 'VSC', date, lap_number, CASE WHEN upper(trim(message)) = 'VIRTUAL SAFETY CAR DEPLOYED' THEN 0 ELSE 1 END, message
    FROM silver_race_control WHERE date IS NOT NULL AND upper(trim(message)) IN ('VIRTUAL SAFETY CAR DEPLOYED', 'VIRTUAL SAFETY CAR ENDING')
    UNION ALL
    SELECT session_key, 'RED', date, lap_number, CASE WHEN upper(trim(flag)) = 'RED' THEN 0 ELSE 1 END, message
    FROM silver_race_control WHERE date IS NOT NULL AND (upper(trim(flag)) = 'RED' OR upper(trim(message)) = 'TRACK CLEAR')
),
eff AS (
    SELECT * FROM (
        SELECT *, lag(e) OVER (PARTITION BY session_key, kind ORDER BY date, e, message) AS prev FROM ev
    ) WHERE (e = 0 AND (prev IS NULL OR prev = 1)) OR (e = 1 AND prev = 0)
),
paired AS (
    SELECT session_key, kind, e, date AS start_time, lap_number AS start_lap,
           lead(date) OVER w AS end_time, lead(lap_number) OVER w AS end_lap, lead(e) OVER w AS nxt
    FROM eff WINDOW w AS (PARTITION BY session_key, kind ORDER BY date, e, message)
)
SELECT p.session_key, p.kind, CAST(row_number() OVER (PARTITION BY p.session_key, p.kind ORDER BY p.start_time) AS INTEGER) AS period_no,
       p.start_time, CASE WHEN p.nxt = 1 THEN p.end_time END AS end_time, p.start_lap,
       CASE WHEN p.nxt = 1 THEN p.end_lap ELSE l.last_lap END AS end_lap
FROM paired p LEFT JOIN (SELECT session_key, max(lap_number) AS last_lap FROM silver_laps GROUP BY ALL) l USING (session_key)
WHERE p.e = 0
