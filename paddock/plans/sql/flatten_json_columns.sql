-- flatten_json_columns: reference statement over the raw tables.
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
)
SELECT series, year, round, e->'Driver'->>'driverId' AS driver_id,
       CAST(coalesce(json_array_length(e->'Constructors'), 0) AS INTEGER) AS constructor_count,
       e->'Constructors'->0->>'constructorId' AS first_id, e->'Constructors'->0->>'name' AS first_name,
       e->'Constructors'->1->>'constructorId' AS second_id, (e->'Constructors'->1->>'constructorId') IS NOT NULL AS has_second
FROM ds
