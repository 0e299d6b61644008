-- The staged rows past each incremental target's mark, and the mark after them.
WITH targets (table_name, data_type) AS (
    VALUES ('dim_endereco', 'sede'), ('dim_endereco', 'agencia'), ('dim_empresa', 'cadastro')
), marks AS (
    SELECT table_name, data_type, max(load_date) AS old_mark
    FROM targets LEFT JOIN dw_load_control USING (table_name, data_type)
    GROUP BY ALL
), staged (kind, day) AS (
    SELECT 'sede', data::DATE FROM {{ head_office_rows }}
    UNION ALL SELECT 'agencia', day FROM {{ branch_rows }}
    UNION ALL SELECT 'cadastro', day FROM {{ registry_rows }}
)
SELECT table_name, data_type, old_mark,
    count(day) FILTER (old_mark IS NULL OR day > old_mark) AS pending_rows,
    count(kind) - count(day) AS undated_rows,
    greatest(max(day), old_mark) AS new_mark
FROM marks LEFT JOIN staged ON kind = data_type
GROUP BY table_name, data_type, old_mark
