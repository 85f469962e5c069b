-- available_seasons: reference statement over the raw tables.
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
SELECT year, CAST(row_number() OVER (ORDER BY year DESC) AS INTEGER) AS rank_desc FROM (
    SELECT year FROM silver_sessions UNION SELECT year FROM silver_driver_standings UNION SELECT year FROM silver_constructor_standings
) WHERE year IS NOT NULL
