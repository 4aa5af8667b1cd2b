-- Zone dimension: per zone id the newest line, greatest text on ties, numbered by id.
WITH typed AS (
    SELECT CASE WHEN regexp_matches(trim(LocationID, E' \t\n\r'), '^[+-]?[0-9]+$')
                THEN TRY_CAST(trim(LocationID, E' \t\n\r') AS INTEGER) END AS cd_zona,
           Zone AS ds_zona, Borough AS ds_distrito, service_zone AS ds_zona_servico, ingest_date
    FROM taxi_zones
),
best AS (
    SELECT cd_zona, arg_max(struct_pack(z := ds_zona, b := ds_distrito, s := ds_zona_servico),
                            struct_pack(d := ingest_date, z := ds_zona, b := ds_distrito, s := ds_zona_servico)) AS line
    FROM typed GROUP BY cd_zona
)
SELECT CAST(row_number() OVER (ORDER BY cd_zona NULLS FIRST) AS INTEGER) AS sk_zona, cd_zona,
       line.z AS ds_zona, line.b AS ds_distrito, line.s AS ds_zona_servico
FROM best
