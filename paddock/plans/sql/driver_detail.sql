-- driver_detail: reference statement over the raw tables.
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
season_drivers AS (
    SELECT d.* EXCLUDE (year), s.series, s.year FROM silver_drivers d JOIN silver_sessions s USING (session_key)
)
SELECT r.series, r.year, r.driver_number, r.session_key, r.full_name, r.name_acronym, r.team_name, r.team_colour
FROM (SELECT *, row_number() OVER (PARTITION BY series, year, driver_number ORDER BY session_key DESC) AS rn FROM season_drivers) r
JOIN (SELECT series, max(year) AS year FROM silver_sessions GROUP BY series) m USING (series, year) WHERE r.rn = 1
