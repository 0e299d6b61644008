-- The rows of every complete delivery, side by side.
WITH complete AS (
    SELECT delivery_id
    FROM toll_files
    WHERE file_name IN ('vehicle-data.csv', 'tollplaza-data.tsv', 'payment-data.txt')
    GROUP BY ALL
    HAVING count(DISTINCT file_name) = 3
)
SELECT delivery_id, line_no, vehicles.rowid, passage_time, vehicle_number, upper(vehicle_type) AS vehicle_type, axles,
    plaza_id, plaza_code, payment_code, vehicle_code
FROM {{ vehicle_rows }} AS vehicles
FULL JOIN {{ plaza_rows }} USING (delivery_id, line_no)
FULL JOIN {{ payment_rows }} USING (delivery_id, line_no)
WHERE delivery_id IN (SELECT * FROM complete)
