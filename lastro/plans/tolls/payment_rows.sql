-- The rows of the fixed-width payment files.
WITH files AS (SELECT delivery_id, content FROM toll_files WHERE file_name = 'payment-data.txt')
SELECT delivery_id, line_no + 1 AS line_no, nullif(trim(line[1:7], ' '), '') AS rowid,
    nullif(trim(line[58:60], ' '), '') AS payment_code, nullif(trim(line[61:65], ' '), '') AS vehicle_code
FROM {{ filled_lines }}
