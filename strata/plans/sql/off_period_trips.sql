-- Per monthly file of the newest landing day: rows picked up outside the file's month.
SELECT source_file,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE tpep_pickup_datetime IS NULL
            OR strftime(tpep_pickup_datetime, '%Y-%m') <> regexp_extract(source_file, '(\d{4}-\d{2})', 1)) AS BIGINT) AS off_period,
       min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup
FROM trip_records
WHERE ingest_date = (SELECT max(ingest_date) FROM trip_records)
GROUP BY 1
