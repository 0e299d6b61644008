-- The data rows of the plaza files, as text.
WITH files AS (SELECT delivery_id, content FROM toll_files WHERE file_name = 'tollplaza-data.tsv'),
cut AS (SELECT *, [nullif(field, '') FOR field IN string_split(line, chr(9))] AS fields FROM {{ filled_lines }})
SELECT delivery_id, data.line_no,
    data.fields[list_position(header.fields, 'Rowid')] AS rowid,
    data.fields[list_position(header.fields, 'Number of axles')] AS axles,
    data.fields[list_position(header.fields, 'Tollplaza id')] AS plaza_id,
    data.fields[list_position(header.fields, 'Tollplaza code')] AS plaza_code
FROM cut AS data JOIN cut AS header USING (delivery_id)
WHERE header.line_no = 0 AND data.line_no > 0
