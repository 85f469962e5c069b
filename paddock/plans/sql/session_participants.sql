-- session_participants: reference statement over the raw tables.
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
)
SELECT l.session_key, l.driver_number, min(l.lap_number) AS first_lap, count(*) AS laps,
       any_value(d.name_acronym) AS name_acronym, any_value(d.team_name) AS team_name, any_value(d.team_colour) AS team_colour
FROM silver_laps l LEFT JOIN silver_drivers d USING (session_key, driver_number)
GROUP BY l.session_key, l.driver_number
