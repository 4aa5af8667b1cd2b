-- Trips landed as text (newest day) conformed to the trusted schema with their labels.
WITH typed AS (
    SELECT
        TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(trim(VendorID) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(VendorID) AS DOUBLE) END) AS INTEGER) AS VendorID,
        TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(trim(passenger_count) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(passenger_count) AS DOUBLE) END) AS INTEGER) AS passenger_count,
        CASE WHEN isnan(TRY_CAST(trim(total_amount) AS FLOAT)) THEN NULL ELSE TRY_CAST(trim(total_amount) AS FLOAT) END AS total_amount,
        TRY_CAST(trim(tpep_pickup_datetime) AS TIMESTAMP) AS tpep_pickup_datetime,
        TRY_CAST(trim(tpep_dropoff_datetime) AS TIMESTAMP) AS tpep_dropoff_datetime,
        CASE WHEN isnan(TRY_CAST(trim(trip_distance) AS FLOAT)) THEN NULL ELSE TRY_CAST(trim(trip_distance) AS FLOAT) END AS trip_distance,
        TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(trim(RatecodeID) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(RatecodeID) AS DOUBLE) END) AS INTEGER) AS RatecodeID,
        CASE WHEN store_and_fwd_flag = 'None' THEN NULL ELSE store_and_fwd_flag END AS store_and_fwd_flag,
        TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(trim(PULocationID) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(PULocationID) AS DOUBLE) END) AS INTEGER) AS PULocationID,
        TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(trim(DOLocationID) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(DOLocationID) AS DOUBLE) END) AS INTEGER) AS DOLocationID,
        TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(trim(payment_type) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(payment_type) AS DOUBLE) END) AS INTEGER) AS payment_type,
        CASE WHEN isnan(TRY_CAST(trim(fare_amount) AS FLOAT)) THEN NULL ELSE TRY_CAST(trim(fare_amount) AS FLOAT) END AS fare_amount,
        CASE WHEN isnan(TRY_CAST(trim(extra) AS FLOAT)) THEN NULL ELSE TRY_CAST(trim(extra) AS FLOAT) END AS extra,
        CASE WHEN isnan(TRY_CAST(trim(mta_tax) AS FLOAT)) THEN NULL ELSE TRY_CAST(trim(mta_tax) AS FLOAT) END AS mta_tax,
        CASE WHEN isnan(TRY_CAST(trim(tip_amount) AS FLOAT)) THEN NULL ELSE TRY_CAST(trim(tip_amount) AS FLOAT) END AS tip_amount,
        CASE WHEN isnan(TRY_CAST(trim(tolls_amount) AS FLOAT)) THEN NULL ELSE TRY_CAST(trim(tolls_amount) AS FLOAT) END AS tolls_amount,
        CASE WHEN isnan(TRY_CAST(trim(improvement_surcharge) AS FLOAT)) THEN NULL ELSE TRY_CAST(trim(improvement_surcharge) AS FLOAT) END AS improvement_surcharge,
        CASE WHEN isnan(TRY_CAST(trim(congestion_surcharge) AS FLOAT)) THEN NULL ELSE TRY_CAST(trim(congestion_surcharge) AS FLOAT) END AS congestion_surcharge,
        CASE WHEN isnan(TRY_CAST(trim(airport_fee) AS FLOAT)) THEN NULL ELSE TRY_CAST(trim(airport_fee) AS FLOAT) END AS airport_fee
    FROM trip_text
    WHERE ingest_date = (SELECT max(ingest_date) FROM trip_text)
)
SELECT *,
       CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC'
            WHEN 6 THEN 'Myle Technologies Inc' WHEN 7 THEN 'Helix' ELSE 'Blank' END AS VendorDesc,
       CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
            WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
            WHEN 99 THEN 'Null/unknown' ELSE 'Blank' END AS RatecodeDesc,
       CASE store_and_fwd_flag WHEN 'Y' THEN 'Store and forward trip' WHEN 'N' THEN 'Not a store and forward trip'
            ELSE 'Blank' END AS store_and_fwd_desc,
       CASE payment_type WHEN 0 THEN 'Flex Fare trip' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
            WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
            ELSE 'Blank' END AS payment_desc
FROM typed
