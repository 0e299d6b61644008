-- The vehicle rows with numbers and times parsed.
SELECT delivery_id, line_no,
    CASE WHEN regexp_full_match(rowid, '\d{1,18}') THEN rowid::BIGINT END AS rowid,
    CASE WHEN regexp_full_match(passage_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') AND passage_time >= '0001'
        THEN TRY_CAST(passage_time AS TIMESTAMP) END AS passage_time,
    CASE WHEN regexp_full_match(vehicle_number, '\d{1,18}') THEN vehicle_number::BIGINT END AS vehicle_number,
    vehicle_type
FROM {{ vehicle_rows }}
