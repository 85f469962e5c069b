-- incident_counts: reference statement over the raw tables.
WITH ses AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key ORDER BY fetch_id DESC) AS rn FROM race_sessions
    ) WHERE rn = 1
),
silver_race_control AS (
    SELECT m.session_key, m.d AS date, m.message, ses.year, m.driver_number, m.lap_number, m.sector, m.category, m.flag, m.scope
    FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key, d, message
                                     ORDER BY fetch_id DESC, category ASC NULLS LAST, flag ASC NULLS LAST, scope ASC NULLS LAST,
                                              driver_number ASC NULLS LAST, lap_number ASC NULLS LAST, sector ASC NULLS LAST) AS rn
        FROM (SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(date AS TIMESTAMPTZ)) END AS d FROM control_messages)
    ) m JOIN ses USING (session_key)
    WHERE m.rn = 1
)
SELECT session_key,
       count(*) FILTER (WHERE category = 'SafetyCar') AS safety_car_messages,
       count(*) FILTER (WHERE category = 'Flag' AND flag = 'RED') AS red_flags
FROM silver_race_control GROUP BY session_key
