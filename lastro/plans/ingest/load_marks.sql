-- The mark of every target in the load log.
SELECT table_name, data_type, max(load_date) AS last_load_date, count(*) AS entries,
    count(*) - count(load_date) AS empty_entries
FROM dw_load_control
GROUP BY ALL
