-- compounds_used: reference statement over the raw tables.
WITH ses AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key ORDER BY fetch_id DESC) AS rn FROM race_sessions
    ) WHERE rn = 1
),
silver_stints AS (
    SELECT s.session_key, s.driver_number, s.stint_number, ses.year, s.lap_start, s.lap_end, upper(s.compound) AS compound,
           s.tyre_age_at_start, s.lap_end - s.lap_start AS stint_laps
    FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, stint_number ORDER BY fetch_id DESC) AS rn
        FROM stint_feed
    ) s JOIN ses USING (session_key)
    WHERE s.rn = 1
)
SELECT session_key,
       list_filter(['SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET'], lambda c: list_contains(list(compound), c)) AS compounds
FROM silver_stints GROUP BY session_key
