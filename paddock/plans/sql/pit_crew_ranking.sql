-- pit_crew_ranking: reference statement over the raw tables.
WITH ses AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key ORDER BY fetch_id DESC) AS rn FROM race_sessions
    ) WHERE rn = 1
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
stops AS (
    SELECT ses.series, ses.year, trim(d.team_name) AS team_name, p.session_key, p.pit_duration_seconds AS duration,
           CASE WHEN regexp_full_match(ses.date_start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(ses.date_start AS TIMESTAMPTZ) END AS started
    FROM silver_pit p JOIN ses USING (session_key) JOIN silver_drivers d ON d.session_key = p.session_key AND d.driver_number = p.driver_number
    WHERE ses.session_type = 'Race' AND NOT isnan(p.pit_duration_seconds) AND trim(d.team_name) <> ''
),
races AS (
    SELECT series, year, session_key, row_number() OVER (PARTITION BY series, year ORDER BY started NULLS LAST, session_key) AS race
    FROM (SELECT DISTINCT series, year, session_key, started FROM stops)
),
trends AS (
    SELECT series, year, team_name, CASE WHEN count(*) > 1 THEN regr_slope(mean, race) END AS trend
    FROM (SELECT series, year, team_name, session_key, avg(duration) AS mean FROM stops GROUP BY ALL) JOIN races USING (series, year, session_key)
    GROUP BY ALL
),
teams AS (
    SELECT series, year, team_name, count(*) AS stops, median(duration) AS median_duration, min(duration) AS best_duration FROM stops GROUP BY ALL
)
SELECT series, year, team_name, stops, median_duration, best_duration,
       CAST(rank() OVER (PARTITION BY series, year ORDER BY median_duration) AS INTEGER) AS rank, trend
FROM teams JOIN trends USING (series, year, team_name)
