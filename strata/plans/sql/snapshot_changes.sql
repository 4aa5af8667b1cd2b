-- Rows added and removed by the newest landing day against the day before, per file.
WITH days AS (SELECT DISTINCT ingest_date AS d FROM trip_records ORDER BY d DESC LIMIT 2),
new_day AS (SELECT max(d) AS d FROM days),
old_day AS (SELECT min(d) AS d FROM days WHERE d < (SELECT d FROM new_day)),
per_row AS (
    SELECT * EXCLUDE (ingest_date, is_new),
           count(*) FILTER (WHERE NOT is_new) AS n_old, count(*) FILTER (WHERE is_new) AS n_new
    FROM (SELECT *, ingest_date = (SELECT d FROM new_day) AS is_new FROM trip_records
          WHERE ingest_date = (SELECT d FROM new_day) OR ingest_date = (SELECT d FROM old_day))
    GROUP BY ALL
)
SELECT source_file,
       CAST(sum(n_old) AS BIGINT) AS rows_old, CAST(sum(n_new) AS BIGINT) AS rows_new,
       CAST(sum(greatest(n_new - n_old, 0)) AS BIGINT) AS added,
       CAST(sum(greatest(n_old - n_new, 0)) AS BIGINT) AS removed
FROM per_row GROUP BY 1
