-- order_within_step: reference statement over the raw tables.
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
sp AS (
    SELECT sp.endpoint, sp.series, sp.season, sp.page_id, sp.fetched_at, t.sl
    FROM result_pages sp, unnest(json_extract(sp.body, '$.MRData.StandingsTable.StandingsLists[*]')) AS t(sl)
    WHERE sp.endpoint IN ('driverStandings', 'constructorStandings')
),
snap AS (
    SELECT * FROM (
        SELECT *, sl->>'round' AS snap_round,
               row_number() OVER (PARTITION BY endpoint, series, season, sl->>'round' ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM sp
    ) WHERE rn = 1
),
ds AS (
    SELECT snap.series, CAST(snap.season AS INTEGER) AS year, snap.snap_round AS round, t.e
    FROM snap, unnest(json_extract(snap.sl, '$.DriverStandings[*]')) AS t(e) WHERE snap.endpoint = 'driverStandings'
),
cs AS (
    SELECT snap.series, CAST(snap.season AS INTEGER) AS year, snap.snap_round AS round, t.e
    FROM snap, unnest(json_extract(snap.sl, '$.ConstructorStandings[*]')) AS t(e) WHERE snap.endpoint = 'constructorStandings'
),
silver_driver_standings AS (
    SELECT series, year, CASE WHEN regexp_full_match(trim(round), '[+-]?\d+') THEN TRY_CAST(trim(round) AS INTEGER) END AS round, e->'Driver'->>'driverId' AS driver_id, CASE WHEN regexp_full_match(trim(e->>'position'), '[+-]?\d+') THEN TRY_CAST(trim(e->>'position') AS INTEGER) END AS position,
           CASE WHEN regexp_full_match(trim(e->>'points'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(trim(e->>'points') AS DOUBLE) END AS points, CASE WHEN regexp_full_match(trim(e->>'wins'), '[+-]?\d+') THEN TRY_CAST(trim(e->>'wins') AS INTEGER) END AS wins, e->'Driver'->>'code' AS driver_code,
           e->'Driver'->>'givenName' AS driver_given_name, e->'Driver'->>'familyName' AS driver_family_name,
           CASE WHEN regexp_full_match(trim(e->'Driver'->>'permanentNumber'), '[+-]?\d+') THEN TRY_CAST(trim(e->'Driver'->>'permanentNumber') AS INTEGER) END AS permanent_number, e->'Driver'->>'nationality' AS driver_nationality,
           CASE WHEN regexp_full_match(trim(e->'Driver'->>'dateOfBirth'), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(e->'Driver'->>'dateOfBirth') AS DATE) END AS date_of_birth,
           e->'Constructors'->0->>'constructorId' AS constructor_id, e->'Constructors'->0->>'name' AS constructor_name,
           coalesce((e->'Constructors'->1->>'constructorId') IS NOT NULL, false) AS team_changed,
           CAST(e->'Constructors' AS VARCHAR) AS constructors_json
    FROM ds
)
SELECT 'gap' AS kind, CAST(session_key AS VARCHAR) || '/' || CAST(lap_number AS VARCHAR) AS step, CAST(driver_number AS VARCHAR) AS member,
       gap_to_leader AS value, CAST(row_number() OVER (PARTITION BY session_key, lap_number ORDER BY gap_to_leader, driver_number) AS INTEGER) AS order_no
FROM gaps WHERE gap_to_leader IS NOT NULL
UNION ALL
SELECT 'position', CAST(session_key AS VARCHAR) || '/' || CAST(lap_number AS VARCHAR), CAST(driver_number AS VARCHAR), CAST(position AS DOUBLE),
       CAST(row_number() OVER (PARTITION BY session_key, lap_number ORDER BY position, driver_number) AS INTEGER)
FROM position_changes
UNION ALL
SELECT 'points', series || '/' || CAST(year AS VARCHAR) || '/' || CAST(round AS VARCHAR), driver_id, points,
       CAST(row_number() OVER (PARTITION BY series, year, round ORDER BY points DESC, driver_id) AS INTEGER)
FROM silver_driver_standings WHERE points IS NOT NULL
