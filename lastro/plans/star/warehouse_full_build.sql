-- The metrics of a sound star: its counts, and no violations.
WITH facts AS {{ revenue_fact }},
versions AS (
    SELECT 'dim_endereco' AS table_name, count(*) AS total, count(date_end) AS closed FROM {{ address_dimension }}
    UNION ALL SELECT 'dim_empresa', count(*), count(date_end) FROM {{ company_dimension }}
), wide AS (
    SELECT table_name, total AS row_count, 0 AS repeated_ids, total - closed AS open_versions,
        closed AS closed_versions, 0 AS broken_intervals
    FROM versions
    UNION ALL BY NAME
    SELECT 'dim_conglomerado' AS table_name, count(*) AS row_count, 0 AS repeated_ids FROM {{ conglomerate_dimension }}
    UNION ALL BY NAME
    SELECT 'fato_receita_lucro' AS table_name, count(*) AS row_count, 0 AS repeated_ids,
        count(*) - count(address_id) AS null_address_id, 0 AS orphan_address_id,
        count(*) - count(company_id) AS null_company_id, 0 AS orphan_company_id,
        count(*) - count(conglomerate_id) AS null_conglomerate_id, 0 AS orphan_conglomerate_id
    FROM facts
)
SELECT * FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (table_name)) INTO NAME metric VALUE value)
