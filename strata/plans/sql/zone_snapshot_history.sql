-- Per zone id and landing day: lines, distinct lines, and whether the set of lines changed.
WITH z AS (
    SELECT CASE WHEN regexp_matches(trim(LocationID, E' \t\n\r'), '^[+-]?[0-9]+$')
                THEN TRY_CAST(trim(LocationID, E' \t\n\r') AS INTEGER) END AS LocationID,
           Borough, Zone, service_zone, ingest_date
    FROM taxi_zones
),
days AS (
    SELECT LocationID, ingest_date, CAST(count(*) AS BIGINT) AS lines,
           CAST(count(DISTINCT struct_pack(b := Borough, z := Zone, s := service_zone)) AS BIGINT) AS variants,
           list_sort(list_distinct(list(struct_pack(b := Borough, z := Zone, s := service_zone)))) AS triples
    FROM z GROUP BY LocationID, ingest_date
),
w AS (
    SELECT *, lag(triples) OVER (PARTITION BY LocationID ORDER BY ingest_date) AS prev,
           row_number() OVER (PARTITION BY LocationID ORDER BY ingest_date) AS n
    FROM days
)
SELECT LocationID, ingest_date, lines, variants,
       CASE WHEN n = 1 THEN false ELSE triples IS DISTINCT FROM prev END AS changed
FROM w
