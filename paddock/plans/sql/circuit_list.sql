-- circuit_list: reference statement over the raw tables.
WITH circuits AS (
    SELECT f.circuit_key, f.circuit_short_name, l.circuit_full_name, f.country_name, f.country_code, f.city, l.track_length_km, l.turns, l.drs_zones, f.first_gp_year, l.lap_record_time, l.lap_record_driver, l.lap_record_year, f.latitude, f.longitude, f.track_map_url
    FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY circuit_key ORDER BY batch_id ASC) AS rn FROM circuit_batches) WHERE rn = 1) f
    JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY circuit_key ORDER BY batch_id DESC) AS rn FROM circuit_batches) WHERE rn = 1) l
      USING (circuit_key)
)
SELECT circuit_key, circuit_short_name, circuit_full_name, country_name, city,
       CAST(track_length_km AS DOUBLE) AS track_length_km, turns, CAST(latitude AS DOUBLE) AS latitude,
       CAST(longitude AS DOUBLE) AS longitude,
       row_number() OVER (ORDER BY country_name ASC NULLS LAST, circuit_short_name ASC NULLS LAST, circuit_key) AS list_order
FROM circuits
