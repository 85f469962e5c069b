-- team_roster: reference statement over the raw tables.
WITH sp AS (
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
),
teams AS (
    SELECT f.team_name, l.full_name, f.base_city, f.base_country, l.engine_supplier, l.team_principal, f.founded_year, l.world_championships
    FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY team_name ORDER BY batch_id ASC) AS rn FROM team_batches) WHERE rn = 1) f
    JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY team_name ORDER BY batch_id DESC) AS rn FROM team_batches) WHERE rn = 1) l
      USING (team_name)
),
top AS (SELECT series, year, max(round) AS r FROM silver_constructor_standings GROUP BY ALL),
nested AS (
    SELECT series, year, round, constructor_id,
           list({'driver_id': driver_id, 'driver_code': driver_code, 'position': position, 'points': points}
                ORDER BY position ASC NULLS LAST, driver_id) AS drivers
    FROM silver_driver_standings GROUP BY ALL
)
SELECT c.series, c.year, c.constructor_id, c.round, c.constructor_name, c.position, c.points,
       coalesce(n.drivers, []) AS drivers, t.full_name, t.base_city, t.engine_supplier, t.team_principal, t.world_championships
FROM silver_constructor_standings c JOIN top ON c.series = top.series AND c.year = top.year AND c.round = top.r
LEFT JOIN nested n ON n.series = c.series AND n.year = c.year AND n.round = c.round AND n.constructor_id = c.constructor_id
LEFT JOIN teams t ON t.team_name = c.constructor_name
