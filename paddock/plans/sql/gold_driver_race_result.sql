-- gold_driver_race_result: reference statement over the raw tables.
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
ps AS (
    SELECT session_key, driver_number, count(*) AS stop_count,
           CAST((200 * sum(CAST(round(pit_duration_seconds * 1000000) AS HUGEINT)) + count(pit_duration_seconds) * 1000000)
                // (2 * count(pit_duration_seconds) * 1000000) AS DOUBLE) / 100 AS avg_pit
    FROM silver_pit GROUP BY ALL
),
bl AS (
    SELECT session_key, driver_number, CAST(round(CAST(CAST(min(lap_duration) AS VARCHAR) AS DECIMAL(38, 12)), 3) AS DOUBLE) AS best
    FROM silver_laps WHERE lap_duration IS NOT NULL AND is_pit_out_lap = false GROUP BY ALL
),
sc AS (SELECT session_key, driver_number, max(stint_number) AS total_stints FROM silver_stints GROUP BY ALL)
SELECT r.series, r.year, r.round, r.driver_id, r.driver_number, r.driver_code, r.driver_family_name, r.constructor_id,
       r.constructor_name, r.position, r.grid, r.positions_gained, r.points, r.status, r.laps_completed, r.fastest_lap_rank,
       r.fastest_lap_time, r.time_text,
       CASE WHEN rs.session_key IS NOT NULL THEN coalesce(ps.stop_count, 0) END AS pit_stop_count,
       CASE WHEN rs.session_key IS NOT NULL THEN ps.avg_pit END AS avg_pit_duration,
       CASE WHEN rs.session_key IS NOT NULL THEN bl.best END AS best_lap_time,
       CASE WHEN rs.session_key IS NOT NULL THEN sc.total_stints END AS total_stints
FROM silver_results r
LEFT JOIN round_sessions rs ON rs.series = r.series AND rs.year = r.year AND rs.round = r.round
LEFT JOIN ps ON ps.session_key = rs.session_key AND ps.driver_number = r.driver_number
LEFT JOIN bl ON bl.session_key = rs.session_key AND bl.driver_number = r.driver_number
LEFT JOIN sc ON sc.session_key = rs.session_key AND sc.driver_number = r.driver_number
