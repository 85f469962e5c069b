-- validate_timing_feeds: reference statement over the raw tables.
WITH x AS (SELECT 1)
SELECT 'laps' AS feed, 'unlisted_session' AS rule, count(*) FILTER (WHERE session_key NOT IN (SELECT session_key FROM race_sessions)) AS failed_rows FROM lap_feed
UNION ALL SELECT 'laps', 'bad_timestamp', count(*) FILTER (WHERE (date_start IS NOT NULL AND (CASE WHEN regexp_full_match(date_start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(date_start AS TIMESTAMPTZ)) END) IS NULL)) FROM lap_feed
UNION ALL SELECT 'laps', 'bad_number', count(*) FILTER (WHERE coalesce(lap_number < 1, false)) FROM lap_feed
UNION ALL SELECT 'laps', 'bad_duration', count(*) FILTER (WHERE (coalesce(lap_duration < 0 OR isnan(lap_duration), false) OR coalesce(duration_sector_1 < 0 OR isnan(duration_sector_1), false) OR coalesce(duration_sector_2 < 0 OR isnan(duration_sector_2), false) OR coalesce(duration_sector_3 < 0 OR isnan(duration_sector_3), false))) FROM lap_feed
UNION ALL SELECT 'pit' AS feed, 'unlisted_session' AS rule, count(*) FILTER (WHERE session_key NOT IN (SELECT session_key FROM race_sessions)) AS failed_rows FROM pit_feed
UNION ALL SELECT 'pit', 'bad_timestamp', count(*) FILTER (WHERE (date IS NOT NULL AND (CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(date AS TIMESTAMPTZ)) END) IS NULL)) FROM pit_feed
UNION ALL SELECT 'pit', 'bad_number', count(*) FILTER (WHERE coalesce(lap_number < 1, false)) FROM pit_feed
UNION ALL SELECT 'pit', 'bad_duration', count(*) FILTER (WHERE (coalesce(pit_duration < 0 OR isnan(pit_duration), false) OR coalesce(lane_duration < 0 OR isnan(lane_duration), false) OR coalesce(stop_duration < 0 OR isnan(stop_duration), false))) FROM pit_feed
UNION ALL SELECT 'stints' AS feed, 'unlisted_session' AS rule, count(*) FILTER (WHERE session_key NOT IN (SELECT session_key FROM race_sessions)) AS failed_rows FROM stint_feed
UNION ALL SELECT 'stints', 'bad_number', count(*) FILTER (WHERE coalesce(stint_number < 1, false)) FROM stint_feed
UNION ALL SELECT 'stints', 'reversed_stint', count(*) FILTER (WHERE coalesce(lap_end < lap_start, false)) FROM stint_feed
UNION ALL SELECT 'position' AS feed, 'unlisted_session' AS rule, count(*) FILTER (WHERE session_key NOT IN (SELECT session_key FROM race_sessions)) AS failed_rows FROM position_feed
UNION ALL SELECT 'position', 'bad_timestamp', count(*) FILTER (WHERE (date IS NOT NULL AND (CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(date AS TIMESTAMPTZ)) END) IS NULL)) FROM position_feed
UNION ALL SELECT 'position', 'bad_number', count(*) FILTER (WHERE coalesce(position < 1, false)) FROM position_feed
UNION ALL SELECT 'race_control' AS feed, 'unlisted_session' AS rule, count(*) FILTER (WHERE session_key NOT IN (SELECT session_key FROM race_sessions)) AS failed_rows FROM control_messages
UNION ALL SELECT 'race_control', 'bad_timestamp', count(*) FILTER (WHERE (date IS NOT NULL AND (CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', TRY_CAST(date AS TIMESTAMPTZ)) END) IS NULL)) FROM control_messages
UNION ALL SELECT 'race_control', 'bad_number', count(*) FILTER (WHERE coalesce(lap_number < 1, false)) FROM control_messages
