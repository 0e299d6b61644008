-- The data rows of the vehicle files, as text.
WITH files AS (SELECT delivery_id, content FROM toll_files WHERE file_name = 'vehicle-data.csv'),
lines AS (SELECT *, ',' AS separator FROM {{ filled_lines }}),
cut AS {{ delimited_fields }}
SELECT delivery_id, data.line_no,
    data.fields[list_position(header.fields, 'Rowid')] AS rowid,
    data.fields[list_position(header.fields, 'Timestamp')] AS passage_time,
    data.fields[list_position(header.fields, 'Anonymized Vehicle number')] AS vehicle_number,
    data.fields[list_position(header.fields, 'Vehicle type')] AS vehicle_type
FROM cut AS data JOIN cut AS header USING (delivery_id)
WHERE header.line_no = 0 AND data.line_no > 0
