-- circuits_by_country: reference statement over the raw tables.
WITH circuits AS (
    SELECT f.circuit_key, f.circuit_short_name, l.circuit_full_name, f.country_name, f.country_code, f.city, l.track_length_km, l.turns, l.drs_zones, f.first_gp_year, l.lap_record_time, l.lap_record_driver, l.lap_record_year, f.latitude, f.longitude, f.track_map_url
    FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY circuit_key ORDER BY batch_id ASC) AS rn FROM circuit_batches) WHERE rn = 1) f
    JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY circuit_key ORDER BY batch_id DESC) AS rn FROM circuit_batches) WHERE rn = 1) l
      USING (circuit_key)
)
SELECT CASE WHEN country_name IS NULL OR country_name = '' THEN 'Other' ELSE country_name END AS country_name,
       count(*) AS circuits, list_sort(list(circuit_short_name) FILTER (WHERE circuit_short_name IS NOT NULL)) AS names
FROM circuits GROUP BY 1
