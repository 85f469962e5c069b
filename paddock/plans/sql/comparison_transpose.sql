-- comparison_transpose: reference statement over the raw tables.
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
raw AS (
    SELECT series, year, driver_id, avg(grid) FILTER (WHERE grid > 0) AS grid, avg(position) AS finish,
           stddev_pop(position) AS consistency, avg(positions_gained) AS gained, sum(coalesce(points, 0)) AS points
    FROM silver_results GROUP BY series, year, driver_id
),
b AS (
    SELECT series, year, min(grid) gl, max(grid) gh, min(finish) fl, max(finish) fh, min(consistency) cl, max(consistency) ch,
           min(gained) al, max(gained) ah, min(points) pl, max(points) ph
    FROM raw GROUP BY series, year
),
scores AS (
    SELECT series, year, driver_id,
           CASE WHEN grid IS NOT NULL AND gh <> gl THEN 100 * (gh - grid) / (gh - gl) END AS grid_score,
           CASE WHEN finish IS NOT NULL AND fh <> fl THEN 100 * (fh - finish) / (fh - fl) END AS finish_score,
           CASE WHEN consistency IS NOT NULL AND ch <> cl THEN 100 * (ch - consistency) / (ch - cl) END AS consistency_score,
           CASE WHEN gained IS NOT NULL AND ah <> al THEN 100 * (gained - al) / (ah - al) END AS gained_score,
           CASE WHEN points IS NOT NULL AND ph <> pl THEN 100 * (points - pl) / (ph - pl) END AS points_score
    FROM raw JOIN b USING (series, year)
),
season AS (
    SELECT series, max(year) AS year FROM scores GROUP BY series ORDER BY series LIMIT 1
),
pick AS (
    SELECT s.*, row_number() OVER (ORDER BY s.points_score DESC NULLS LAST, s.driver_id) AS pos
    FROM scores s JOIN season USING (series, year)
),
long AS (
    SELECT pos, unnest(['grid', 'finish', 'consistency', 'gained', 'points']) AS metric,
           unnest([grid_score, finish_score, consistency_score, gained_score, points_score]) AS score
    FROM pick WHERE pos <= 2
)
SELECT m.metric, a.score AS score_a, b.score AS score_b
FROM (SELECT unnest(['grid', 'finish', 'consistency', 'gained', 'points']) AS metric) m
LEFT JOIN long a ON a.metric = m.metric AND a.pos = 1
LEFT JOIN long b ON b.metric = m.metric AND b.pos = 2
