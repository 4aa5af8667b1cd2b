-- Trips, revenue and mean distance between pickup and drop-off boroughs.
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
),
zones AS (
    SELECT cd_zona, line.z AS ds_zona, line.b AS ds_distrito, line.s AS ds_zona_servico
    FROM (
        SELECT CASE WHEN regexp_matches(trim(LocationID, E' \t\n\r'), '^[+-]?[0-9]+$')
                    THEN TRY_CAST(trim(LocationID, E' \t\n\r') AS INTEGER) END AS cd_zona,
               arg_max(struct_pack(z := Zone, b := Borough, s := service_zone),
                       struct_pack(d := ingest_date, z := Zone, b := Borough, s := service_zone)) AS line
        FROM taxi_zones GROUP BY 1
    )
)
SELECT p.ds_distrito AS ds_distrito_embarque, d.ds_distrito AS ds_distrito_desembarque,
       CAST(count(*) AS BIGINT) AS corridas, sum(CAST(f.vl_total AS DOUBLE)) AS receita,
       avg(CAST(f.vl_distancia_mi AS DOUBLE)) AS distancia_media
FROM fact f
LEFT JOIN zones p ON p.cd_zona IS NOT DISTINCT FROM f.cd_zona_embarque
LEFT JOIN zones d ON d.cd_zona IS NOT DISTINCT FROM f.cd_zona_desembarque
GROUP BY 1, 2
