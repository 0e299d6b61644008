-- The data lines of each report's latest download.
SELECT * EXCLUDE (downloaded_at)
FROM {{ report_rows }}
WHERE file_id IN (SELECT last(file_id ORDER BY downloaded_at, file_id) FROM statement_files GROUP BY folder, file_name)
