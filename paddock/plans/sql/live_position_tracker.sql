-- live_position_tracker: reference statement over the raw tables.
WITH e AS (SELECT DISTINCT session_key, driver_number, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(date AS TIMESTAMPTZ)) END AS t, position, fetch_id FROM position_feed WHERE CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(date AS TIMESTAMPTZ)) END IS NOT NULL)
SELECT session_key, driver_number, arg_max(position, (t, fetch_id, position)) AS position, max(t) AS last_event,
       count(DISTINCT (t, position)) AS events
FROM e GROUP BY session_key, driver_number
