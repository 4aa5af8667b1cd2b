-- Count, mean, sample standard deviation, min and max of each numeric trusted column.
WITH trusted AS (
    SELECT
        TRY_CAST(VendorID AS INTEGER) AS cd_empresa,
        TRY_CAST(trunc(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END) AS INTEGER) AS qt_passageiros,
        CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS FLOAT) AS vl_total,
        tpep_pickup_datetime AS ts_inicio_corrida,
        tpep_dropoff_datetime AS ts_fim_corrida,
        CAST(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS FLOAT) AS vl_distancia_mi,
        TRY_CAST(trunc(CASE WHEN isnan(RatecodeID) THEN NULL ELSE RatecodeID END) AS INTEGER) AS cd_tarifa,
        store_and_fwd_flag AS fl_transmissao,
        TRY_CAST(PULocationID AS INTEGER) AS cd_zona_embarque,
        TRY_CAST(DOLocationID AS INTEGER) AS cd_zona_desembarque,
        TRY_CAST(payment_type AS INTEGER) AS cd_pagamento,
        CAST(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS FLOAT) AS vl_tarifa_base,
        CAST(CASE WHEN isnan(extra) THEN NULL ELSE extra END AS FLOAT) AS vl_extra,
        CAST(CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS FLOAT) AS vl_mta_tax,
        CAST(CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS FLOAT) AS vl_gorjeta,
        CAST(CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS FLOAT) AS vl_pedagio,
        CAST(CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS FLOAT) AS vl_sobretaxa_melhoria,
        CAST(CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS FLOAT) AS vl_sobretaxa_congestionamento,
        CAST(CASE WHEN isnan(airport_fee) THEN NULL ELSE airport_fee END AS FLOAT) AS vl_taxa_aeroporto
    FROM trip_records
    WHERE ingest_date = (SELECT max(ingest_date) FROM trip_records)
),
business AS (
    SELECT *,
        CASE cd_empresa WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC'
             WHEN 6 THEN 'Myle Technologies Inc' WHEN 7 THEN 'Helix' ELSE 'Blank' END AS ds_empresa,
        CASE cd_tarifa WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
             WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
             WHEN 99 THEN 'Null/unknown' ELSE 'Blank' END AS ds_tarifa,
        CASE fl_transmissao WHEN 'Y' THEN 'Store and forward trip' WHEN 'N' THEN 'Not a store and forward trip'
             ELSE 'Blank' END AS ds_transmissao,
        CASE cd_pagamento WHEN 0 THEN 'Flex Fare trip' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
             WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
             ELSE 'Blank' END AS ds_pagamento
    FROM trusted
),
fact AS (
    SELECT * EXCLUDE (ds_empresa, ds_tarifa, ds_transmissao, ds_pagamento) FROM business
    WHERE vl_total >= 0 AND qt_passageiros >= 0 AND vl_distancia_mi >= 0
      AND ts_inicio_corrida >= TIMESTAMP '2023-01-01 00:00:00'
      AND ts_inicio_corrida <= TIMESTAMP '2023-05-31 00:00:00'
)
SELECT 'cd_empresa' AS column_name, CAST(count(cd_empresa) AS BIGINT) AS n, avg(CAST(cd_empresa AS DOUBLE)) AS mean, stddev_samp(CAST(cd_empresa AS DOUBLE)) AS stddev, CAST(min(cd_empresa) AS DOUBLE) AS min, CAST(max(cd_empresa) AS DOUBLE) AS max FROM business
UNION ALL
SELECT 'qt_passageiros' AS column_name, CAST(count(qt_passageiros) AS BIGINT) AS n, avg(CAST(qt_passageiros AS DOUBLE)) AS mean, stddev_samp(CAST(qt_passageiros AS DOUBLE)) AS stddev, CAST(min(qt_passageiros) AS DOUBLE) AS min, CAST(max(qt_passageiros) AS DOUBLE) AS max FROM business
UNION ALL
SELECT 'vl_total' AS column_name, CAST(count(vl_total) AS BIGINT) AS n, avg(CAST(vl_total AS DOUBLE)) AS mean, stddev_samp(CAST(vl_total AS DOUBLE)) AS stddev, CAST(min(vl_total) AS DOUBLE) AS min, CAST(max(vl_total) AS DOUBLE) AS max FROM business
UNION ALL
SELECT 'vl_distancia_mi' AS column_name, CAST(count(vl_distancia_mi) AS BIGINT) AS n, avg(CAST(vl_distancia_mi AS DOUBLE)) AS mean, stddev_samp(CAST(vl_distancia_mi AS DOUBLE)) AS stddev, CAST(min(vl_distancia_mi) AS DOUBLE) AS min, CAST(max(vl_distancia_mi) AS DOUBLE) AS max FROM business
UNION ALL
SELECT 'cd_tarifa' AS column_name, CAST(count(cd_tarifa) AS BIGINT) AS n, avg(CAST(cd_tarifa AS DOUBLE)) AS mean, stddev_samp(CAST(cd_tarifa AS DOUBLE)) AS stddev, CAST(min(cd_tarifa) AS DOUBLE) AS min, CAST(max(cd_tarifa) AS DOUBLE) AS max FROM business
UNION ALL
SELECT 'cd_zona_embarque' AS column_name, CAST(count(cd_zona_embarque) AS BIGINT) AS n, avg(CAST(cd_zona_embarque AS DOUBLE)) AS mean, stddev_samp(CAST(cd_zona_embarque AS DOUBLE)) AS stddev, CAST(min(cd_zona_embarque) AS DOUBLE) AS min, CAST(max(cd_zona_embarque) AS DOUBLE) AS max FROM business
UNION ALL
SELECT 'cd_zona_desembarque' AS column_name, CAST(count(cd_zona_desembarque) AS BIGINT) AS n, avg(CAST(cd_zona_desembarque AS DOUBLE)) AS mean, stddev_samp(CAST(cd_zona_desembarque AS DOUBLE)) AS stddev, CAST(min(cd_zona_desembarque) AS DOUBLE) AS min, CAST(max(cd_zona_desembarque) AS DOUBLE) AS max FROM business
UNION ALL
SELECT 'cd_pagamento' AS column_name, CAST(count(cd_pagamento) AS BIGINT) AS n, avg(CAST(cd_pagamento AS DOUBLE)) AS mean, stddev_samp(CAST(cd_pagamento AS DOUBLE)) AS stddev, CAST(min(cd_pagamento) AS DOUBLE) AS min, CAST(max(cd_pagamento) AS DOUBLE) AS max FROM business
UNION ALL
SELECT 'vl_tarifa_base' AS column_name, CAST(count(vl_tarifa_base) AS BIGINT) AS n, avg(CAST(vl_tarifa_base AS DOUBLE)) AS mean, stddev_samp(CAST(vl_tarifa_base AS DOUBLE)) AS stddev, CAST(min(vl_tarifa_base) AS DOUBLE) AS min, CAST(max(vl_tarifa_base) AS DOUBLE) AS max FROM business
UNION ALL
SELECT 'vl_extra' AS column_name, CAST(count(vl_extra) AS BIGINT) AS n, avg(CAST(vl_extra AS DOUBLE)) AS mean, stddev_samp(CAST(vl_extra AS DOUBLE)) AS stddev, CAST(min(vl_extra) AS DOUBLE) AS min, CAST(max(vl_extra) AS DOUBLE) AS max FROM business
UNION ALL
SELECT 'vl_mta_tax' AS column_name, CAST(count(vl_mta_tax) AS BIGINT) AS n, avg(CAST(vl_mta_tax AS DOUBLE)) AS mean, stddev_samp(CAST(vl_mta_tax AS DOUBLE)) AS stddev, CAST(min(vl_mta_tax) AS DOUBLE) AS min, CAST(max(vl_mta_tax) AS DOUBLE) AS max FROM business
UNION ALL
SELECT 'vl_gorjeta' AS column_name, CAST(count(vl_gorjeta) AS BIGINT) AS n, avg(CAST(vl_gorjeta AS DOUBLE)) AS mean, stddev_samp(CAST(vl_gorjeta AS DOUBLE)) AS stddev, CAST(min(vl_gorjeta) AS DOUBLE) AS min, CAST(max(vl_gorjeta) AS DOUBLE) AS max FROM business
UNION ALL
SELECT 'vl_pedagio' AS column_name, CAST(count(vl_pedagio) AS BIGINT) AS n, avg(CAST(vl_pedagio AS DOUBLE)) AS mean, stddev_samp(CAST(vl_pedagio AS DOUBLE)) AS stddev, CAST(min(vl_pedagio) AS DOUBLE) AS min, CAST(max(vl_pedagio) AS DOUBLE) AS max FROM business
UNION ALL
SELECT 'vl_sobretaxa_melhoria' AS column_name, CAST(count(vl_sobretaxa_melhoria) AS BIGINT) AS n, avg(CAST(vl_sobretaxa_melhoria AS DOUBLE)) AS mean, stddev_samp(CAST(vl_sobretaxa_melhoria AS DOUBLE)) AS stddev, CAST(min(vl_sobretaxa_melhoria) AS DOUBLE) AS min, CAST(max(vl_sobretaxa_melhoria) AS DOUBLE) AS max FROM business
UNION ALL
SELECT 'vl_sobretaxa_congestionamento' AS column_name, CAST(count(vl_sobretaxa_congestionamento) AS BIGINT) AS n, avg(CAST(vl_sobretaxa_congestionamento AS DOUBLE)) AS mean, stddev_samp(CAST(vl_sobretaxa_congestionamento AS DOUBLE)) AS stddev, CAST(min(vl_sobretaxa_congestionamento) AS DOUBLE) AS min, CAST(max(vl_sobretaxa_congestionamento) AS DOUBLE) AS max FROM business
UNION ALL
SELECT 'vl_taxa_aeroporto' AS column_name, CAST(count(vl_taxa_aeroporto) AS BIGINT) AS n, avg(CAST(vl_taxa_aeroporto AS DOUBLE)) AS mean, stddev_samp(CAST(vl_taxa_aeroporto AS DOUBLE)) AS stddev, CAST(min(vl_taxa_aeroporto) AS DOUBLE) AS min, CAST(max(vl_taxa_aeroporto) AS DOUBLE) AS max FROM business
