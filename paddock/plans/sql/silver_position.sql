-- silver_position: reference statement over the raw tables.
WITH ses AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key ORDER BY fetch_id DESC) AS rn FROM race_sessions
    ) WHERE rn = 1
),
silver_position AS (
    SELECT p.session_key, p.driver_number, p.d AS date, ses.year, p.position
    FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, d ORDER BY fetch_id DESC, position DESC) AS rn
        FROM (SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(date AS TIMESTAMPTZ)) END AS d FROM position_feed) WHERE d IS NOT NULL
    ) p JOIN ses USING (session_key)
    WHERE p.rn = 1
)
SELECT * FROM silver_position
