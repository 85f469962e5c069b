-- bronze_sessions: reference statement over the raw tables.
WITH x AS (SELECT 1)
SELECT * FROM race_sessions
