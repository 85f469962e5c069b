-- table_coverage: reference statement over the raw tables.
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
payload_elements AS (
    SELECT d.payload_id, d.fetched_at, t.el, t.idx
    FROM (SELECT * FROM driver_payloads
          WHERE http_status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY') d,
         unnest(json_extract(d.body, '$[*]')) WITH ORDINALITY AS t(el, idx)
    WHERE json_type(t.el) = 'OBJECT'
),
bronze_drivers AS (
    SELECT * FROM (
        SELECT TRY_CAST(el->>'session_key' AS BIGINT) AS session_key, TRY_CAST(el->>'meeting_key' AS BIGINT) AS meeting_key,
               TRY_CAST(el->>'driver_number' AS INTEGER) AS driver_number, el->>'broadcast_name' AS broadcast_name,
               el->>'full_name' AS full_name, el->>'name_acronym' AS name_acronym, el->>'team_name' AS team_name,
               el->>'team_colour' AS team_colour, el->>'first_name' AS first_name, el->>'last_name' AS last_name,
               el->>'headshot_url' AS headshot_url, el->>'country_code' AS country_code, payload_id,
               row_number() OVER (PARTITION BY TRY_CAST(el->>'session_key' AS BIGINT), TRY_CAST(el->>'driver_number' AS INTEGER)
                                  ORDER BY fetched_at DESC, payload_id DESC, idx DESC) AS rn
        FROM payload_elements
    ) WHERE rn = 1
),
silver_drivers AS (
    SELECT b.session_key, b.driver_number, b.meeting_key, ses.year, b.broadcast_name, b.full_name, b.name_acronym,
           b.team_name, b.team_colour, b.first_name, b.last_name, coalesce(b.headshot_url, '') AS headshot_url,
           CASE WHEN b.country_code IS NULL OR b.country_code = '' THEN 'N/A' ELSE b.country_code END AS country_code
    FROM bronze_drivers b LEFT JOIN ses USING (session_key)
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
silver_stints AS (
    SELECT s.session_key, s.driver_number, s.stint_number, ses.year, s.lap_start, s.lap_end, upper(s.compound) AS compound,
           s.tyre_age_at_start, s.lap_end - s.lap_start AS stint_laps
    FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, stint_number ORDER BY fetch_id DESC) AS rn
        FROM stint_feed
    ) s JOIN ses USING (session_key)
    WHERE s.rn = 1
),
silver_position AS (
    SELECT p.session_key, p.driver_number, p.d AS date, ses.year, p.position
    FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, d ORDER BY fetch_id DESC, position DESC) AS rn
        FROM (SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(date AS TIMESTAMPTZ)) END AS d FROM position_feed) WHERE d IS NOT NULL
    ) p JOIN ses USING (session_key)
    WHERE p.rn = 1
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
p AS (
    SELECT *, CASE WHEN regexp_full_match(trim(json_extract_string(body, '$.MRData.limit')), '[+-]?\d+') THEN TRY_CAST(trim(json_extract_string(body, '$.MRData.limit')) AS INTEGER) END AS lim,
              CASE WHEN regexp_full_match(trim(json_extract_string(body, '$.MRData.total')), '[+-]?\d+') THEN TRY_CAST(trim(json_extract_string(body, '$.MRData.total')) AS INTEGER) END AS total
    FROM result_pages WHERE endpoint = 'results'
),
runs AS (
    SELECT series, season, run_id, max(fetched_at) AS fa, max(lim) AS lim, max(total) AS total,
           max(page_offset) AS mo, count(DISTINCT page_offset) AS d, min(page_offset) AS mn,
           count(*) FILTER (WHERE page_offset % lim <> 0) AS odd
    FROM p GROUP BY series, season, run_id
),
chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY series, season ORDER BY fa DESC, run_id DESC) AS rn
        FROM runs WHERE lim > 0 AND mo + lim >= total AND odd = 0 AND mn = 0 AND d = floor(mo / lim) + 1
    ) WHERE rn = 1
),
races AS (
    SELECT p.series, p.season, p.page_offset, t.race, t.ri
    FROM p JOIN chosen c USING (series, season, run_id),
         unnest(json_extract(p.body, '$.MRData.RaceTable.Races[*]')) WITH ORDINALITY AS t(race, ri)
),
entries AS (
    SELECT r.*, t.res, t.xi FROM races r, unnest(json_extract(r.race, '$.Results[*]')) WITH ORDINALITY AS t(res, xi)
),
bronze_results AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT series, CAST(season AS INTEGER) AS year, race->>'round' AS round, race->>'raceName' AS race_name,
               race->'Circuit'->>'circuitId' AS circuit_id, race->'Circuit'->>'circuitName' AS circuit_name,
               race->>'date' AS race_date, race->>'time' AS race_time, res->'Driver'->>'driverId' AS driver_id,
               res->>'number' AS number, res->>'position' AS position, res->>'positionText' AS position_text,
               res->>'points' AS points, res->>'grid' AS grid, res->>'laps' AS laps, res->>'status' AS status,
               res->'Time'->>'millis' AS time_millis, res->'Time'->>'time' AS time_text,
               res->'FastestLap'->>'rank' AS fastest_lap_rank, res->'FastestLap'->>'lap' AS fastest_lap_number,
               res->'FastestLap'->'Time'->>'time' AS fastest_lap_time, res->'Driver' AS driver_json,
               res->'Constructor' AS constructor_json,
               row_number() OVER (PARTITION BY series, CAST(season AS INTEGER), race->>'round', res->'Driver'->>'driverId'
                                  ORDER BY page_offset, ri, xi) AS rn
        FROM entries
    ) WHERE rn = 1
),
silver_results AS (
    SELECT series, year, CASE WHEN regexp_full_match(trim(round), '[+-]?\d+') THEN TRY_CAST(trim(round) AS INTEGER) END AS round, driver_id, race_name, circuit_id, circuit_name, CASE WHEN regexp_full_match(trim(race_date), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(race_date) AS DATE) END AS race_date,
           CASE WHEN regexp_full_match(trim(number), '[+-]?\d+') THEN TRY_CAST(trim(number) AS INTEGER) END AS driver_number, CASE WHEN regexp_full_match(trim(position), '[+-]?\d+') THEN TRY_CAST(trim(position) AS INTEGER) END AS position, position_text, CASE WHEN regexp_full_match(trim(points), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(trim(points) AS DOUBLE) END AS points,
           CASE WHEN regexp_full_match(trim(grid), '[+-]?\d+') THEN TRY_CAST(trim(grid) AS INTEGER) END AS grid, CASE WHEN regexp_full_match(trim(laps), '[+-]?\d+') THEN TRY_CAST(trim(laps) AS INTEGER) END AS laps_completed, status, CASE WHEN regexp_full_match(trim(time_millis), '[+-]?\d+') THEN TRY_CAST(trim(time_millis) AS BIGINT) END AS time_millis, time_text,
           CASE WHEN regexp_full_match(trim(fastest_lap_rank), '[+-]?\d+') THEN TRY_CAST(trim(fastest_lap_rank) AS INTEGER) END AS fastest_lap_rank, CASE WHEN regexp_full_match(trim(fastest_lap_number), '[+-]?\d+') THEN TRY_CAST(trim(fastest_lap_number) AS INTEGER) END AS fastest_lap_number, fastest_lap_time,
           driver_json->>'code' AS driver_code, driver_json->>'givenName' AS driver_given_name,
           driver_json->>'familyName' AS driver_family_name, driver_json->>'nationality' AS driver_nationality,
           constructor_json->>'constructorId' AS constructor_id, constructor_json->>'name' AS constructor_name,
           constructor_json->>'nationality' AS constructor_nationality,
           CASE WHEN regexp_full_match(trim(grid), '[+-]?\d+') THEN TRY_CAST(trim(grid) AS INTEGER) END - CASE WHEN regexp_full_match(trim(position), '[+-]?\d+') THEN TRY_CAST(trim(position) AS INTEGER) END AS positions_gained
    FROM bronze_results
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
),
silver_constructor_standings AS (
    SELECT series, year, CASE WHEN regexp_full_match(trim(round), '[+-]?\d+') THEN TRY_CAST(trim(round) AS INTEGER) END AS round, e->'Constructor'->>'constructorId' AS constructor_id,
           CASE WHEN regexp_full_match(trim(e->>'position'), '[+-]?\d+') THEN TRY_CAST(trim(e->>'position') AS INTEGER) END AS position, CASE WHEN regexp_full_match(trim(e->>'points'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(trim(e->>'points') AS DOUBLE) END AS points, CASE WHEN regexp_full_match(trim(e->>'wins'), '[+-]?\d+') THEN TRY_CAST(trim(e->>'wins') AS INTEGER) END AS wins,
           e->'Constructor'->>'name' AS constructor_name, e->'Constructor'->>'nationality' AS constructor_nationality
    FROM cs
)
SELECT 'sessions' AS table_name, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS years, count(*) AS rows FROM silver_sessions
UNION ALL SELECT 'drivers', min(year), max(year), count(DISTINCT year), count(*) FROM silver_drivers
UNION ALL SELECT 'laps', min(year), max(year), count(DISTINCT year), count(*) FROM silver_laps
UNION ALL SELECT 'pit', min(year), max(year), count(DISTINCT year), count(*) FROM silver_pit
UNION ALL SELECT 'stints', min(year), max(year), count(DISTINCT year), count(*) FROM silver_stints
UNION ALL SELECT 'position', min(year), max(year), count(DISTINCT year), count(*) FROM silver_position
UNION ALL SELECT 'race_control', min(year), max(year), count(DISTINCT year), count(*) FROM silver_race_control
UNION ALL SELECT 'results', min(year), max(year), count(DISTINCT year), count(*) FROM silver_results
UNION ALL SELECT 'driver_standings', min(year), max(year), count(DISTINCT year), count(*) FROM silver_driver_standings
UNION ALL SELECT 'constructor_standings', min(year), max(year), count(DISTINCT year), count(*) FROM silver_constructor_standings
