-- merge_team_seeds: reference statement over the raw tables.
WITH teams AS (
    SELECT f.team_name, l.full_name, f.base_city, f.base_country, l.engine_supplier, l.team_principal, f.founded_year, l.world_championships
    FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY team_name ORDER BY batch_id ASC) AS rn FROM team_batches) WHERE rn = 1) f
    JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY team_name ORDER BY batch_id DESC) AS rn FROM team_batches) WHERE rn = 1) l
      USING (team_name)
)
SELECT * FROM teams
