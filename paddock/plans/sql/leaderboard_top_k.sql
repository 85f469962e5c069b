-- leaderboard_top_k: reference statement over the raw tables.
WITH p AS (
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
race AS (
    SELECT 'race' AS source, series, year, round,
           CAST(row_number() OVER (PARTITION BY series, year, round ORDER BY position ASC NULLS LAST, driver_id) AS INTEGER) AS rank,
           driver_id, position, points FROM silver_results
),
st AS (
    SELECT 'standings' AS source, s.series, s.year, s.round,
           CAST(row_number() OVER (PARTITION BY s.series, s.year ORDER BY s.position ASC NULLS LAST, s.driver_id) AS INTEGER) AS rank,
           s.driver_id, s.position, s.points
    FROM silver_driver_standings s JOIN (SELECT series, year, max(round) AS r FROM silver_driver_standings GROUP BY ALL) m
      ON s.series = m.series AND s.year = m.year AND s.round = m.r
)
SELECT *, CASE WHEN rank <= 3 THEN 'podium' ELSE 'top' END AS tier
FROM (SELECT * FROM race UNION ALL SELECT * FROM st) WHERE rank <= 10
