-- stabilise_schema: reference statement over the raw tables.
WITH el AS (
    SELECT d.payload_id, CAST(t.idx - 1 AS INTEGER) AS element_index, t.el
    FROM (SELECT * FROM driver_payloads WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY') d,
         unnest(json_extract(d.body, '$[*]')) WITH ORDINALITY AS t(el, idx)
    WHERE json_type(t.el) = 'OBJECT'
)
SELECT payload_id, element_index, TRY_CAST(el->>'meeting_key' AS BIGINT) AS meeting_key, TRY_CAST(el->>'session_key' AS BIGINT) AS session_key,
       TRY_CAST(el->>'driver_number' AS INTEGER) AS driver_number, el->>'broadcast_name' AS broadcast_name, el->>'full_name' AS full_name,
       el->>'name_acronym' AS name_acronym, el->>'team_name' AS team_name, el->>'team_colour' AS team_colour,
       el->>'first_name' AS first_name, el->>'last_name' AS last_name, el->>'headshot_url' AS headshot_url, el->>'country_code' AS country_code
FROM el
