-- The positions at which a delivery's three files disagree on the row id.
WITH ids AS (
    SELECT 'vehicle' AS kind, delivery_id, line_no, rowid FROM {{ vehicle_rows }}
    UNION ALL SELECT 'plaza', delivery_id, line_no, rowid FROM {{ plaza_rows }}
    UNION ALL SELECT 'payment', delivery_id, line_no, rowid FROM {{ payment_rows }}
), bad_positions AS (
    SELECT delivery_id, line_no
    FROM ids
    GROUP BY ALL
    HAVING count(*) < 3 OR count(DISTINCT trim(coalesce(rowid, ''), ' ')) > 1
), deliveries AS (SELECT delivery_id, list(file_name) AS arrived FROM toll_files GROUP BY ALL)
SELECT delivery_id,
    CASE WHEN 'vehicle-data.csv' IN arrived THEN count(*) FILTER (kind = 'vehicle') END::INT AS vehicle_rows,
    CASE WHEN 'tollplaza-data.tsv' IN arrived THEN count(*) FILTER (kind = 'plaza') END::INT AS plaza_rows,
    CASE WHEN 'payment-data.txt' IN arrived THEN count(*) FILTER (kind = 'payment') END::INT AS payment_rows,
    count(DISTINCT bad_positions.line_no)::INT AS misaligned, min(bad_positions.line_no) AS first_misaligned
FROM deliveries LEFT JOIN ids USING (delivery_id) LEFT JOIN bad_positions USING (delivery_id, line_no)
GROUP BY delivery_id, arrived
