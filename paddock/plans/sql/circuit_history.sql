-- circuit_history: reference statement over the raw tables.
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
race_list AS (
    SELECT DISTINCT series, year, round, race_date FROM silver_results WHERE race_date IS NOT NULL AND round IS NOT NULL
),
race_ses AS (SELECT session_key, series, year, date_start FROM silver_sessions WHERE session_type = 'Race' AND session_name = 'Race'),
matched AS (
    SELECT session_key, round, race_date FROM (
        SELECT s.session_key, r.round, r.race_date,
               row_number() OVER (PARTITION BY s.session_key
                                  ORDER BY abs(date_diff('day', CAST(s.date_start AS DATE), r.race_date)), r.round) AS rn
        FROM race_ses s JOIN race_list r
          ON s.series = r.series AND s.year = r.year AND abs(date_diff('day', CAST(s.date_start AS DATE), r.race_date)) <= 1
        WHERE s.date_start IS NOT NULL
    ) WHERE rn = 1
),
bridge AS (SELECT s.session_key, s.series, s.year, m.round, m.race_date FROM race_ses s LEFT JOIN matched m USING (session_key)),
round_sessions AS (SELECT series, year, round, min(session_key) AS session_key FROM bridge WHERE round IS NOT NULL GROUP BY ALL),
winners AS (
    SELECT series, year, round, driver_id AS winner_driver_id, driver_code AS winner_code,
           coalesce(driver_given_name, '') || ' ' || coalesce(driver_family_name, '') AS winner_name,
           constructor_name AS winner_team, time_text AS winning_time, laps_completed AS total_laps
    FROM (SELECT *, row_number() OVER (PARTITION BY series, year, round ORDER BY driver_id) AS rn
          FROM silver_results WHERE position = 1) WHERE rn = 1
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
incidents AS (
    SELECT session_key, count(*) FILTER (WHERE category = 'SafetyCar') AS sc, count(*) FILTER (WHERE category = 'Flag' AND flag = 'RED') AS rf
    FROM silver_race_control GROUP BY session_key
),
summary AS (
    SELECT b.session_key, b.series, b.year, b.round, s.circuit_short_name, s.country_name, s.country_code, s.location, s.date_start,
           w.winner_driver_id, w.winner_code, w.winner_name, w.winner_team, w.winning_time, w.total_laps,
           coalesce(i.sc, 0) AS safety_car_events, coalesce(i.rf, 0) AS red_flag_count
    FROM bridge b JOIN silver_sessions s USING (session_key)
    LEFT JOIN winners w ON w.series = b.series AND w.year = b.year AND w.round = b.round
    LEFT JOIN incidents i ON i.session_key = b.session_key
    WHERE b.round IS NOT NULL
),
circuits AS (
    SELECT f.circuit_key, f.circuit_short_name, l.circuit_full_name, f.country_name, f.country_code, f.city, l.track_length_km, l.turns, l.drs_zones, f.first_gp_year, l.lap_record_time, l.lap_record_driver, l.lap_record_year, f.latitude, f.longitude, f.track_map_url
    FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY circuit_key ORDER BY batch_id ASC) AS rn FROM circuit_batches) WHERE rn = 1) f
    JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY circuit_key ORDER BY batch_id DESC) AS rn FROM circuit_batches) WHERE rn = 1) l
      USING (circuit_key)
),
ranked AS (
    SELECT m.*, s.circuit_key, row_number() OVER (PARTITION BY s.circuit_key ORDER BY m.year DESC, m.date_start DESC, m.session_key DESC) AS rk
    FROM summary m JOIN silver_sessions s USING (session_key)
),
nested AS (
    SELECT circuit_key, list({'series': series, 'year': year, 'round': round, 'date_start': date_start, 'winner_name': winner_name,
                              'winner_team': winner_team} ORDER BY rk) AS recent_races
    FROM ranked WHERE rk <= 10 GROUP BY circuit_key
)
SELECT c.circuit_key, c.circuit_short_name, coalesce(n.recent_races, []) AS recent_races
FROM circuits c LEFT JOIN nested n USING (circuit_key)
