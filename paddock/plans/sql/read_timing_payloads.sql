-- read_timing_payloads: reference statement over the raw tables.
WITH x AS (SELECT 1)
SELECT d.payload_id, CAST(t.idx - 1 AS INTEGER) AS element_index, timezone('UTC', d.fetched_at) AS fetched_at,
       CAST(t.el AS VARCHAR) AS element_json
FROM (SELECT * FROM driver_payloads WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY') d,
     unnest(json_extract(d.body, '$[*]')) WITH ORDINALITY AS t(el, idx)
