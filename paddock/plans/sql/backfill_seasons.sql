-- backfill_seasons: reference statement over the raw tables.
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
)
SELECT series, year, round, driver_id, position_text, points FROM bronze_results
