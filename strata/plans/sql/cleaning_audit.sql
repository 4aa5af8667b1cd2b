-- Rows before and after the sanity rules over the trusted trips.
WITH newest AS (SELECT max(ingest_date) AS d FROM trip_records),
trusted AS (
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
        CAST(CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS FLOAT) AS vl_gorjeta
    FROM trip_records
    WHERE ingest_date = (SELECT d FROM newest)
),
fact AS (
    SELECT * FROM trusted
    WHERE vl_total >= 0 AND qt_passageiros >= 0 AND vl_distancia_mi >= 0
      AND ts_inicio_corrida >= TIMESTAMP '2023-01-01 00:00:00'
      AND ts_inicio_corrida <= TIMESTAMP '2023-05-31 00:00:00'
),
counts AS (SELECT (SELECT count(*) FROM trusted) AS antes, (SELECT count(*) FROM fact) AS depois)
SELECT CAST(antes AS BIGINT) AS antes, CAST(depois AS BIGINT) AS depois,
       CAST(antes - depois AS BIGINT) AS removidos,
       round_even(100.0 * (antes - depois) / greatest(antes, 1), 4) AS perc_removido
FROM counts
