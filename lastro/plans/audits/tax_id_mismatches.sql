-- Declared tax IDs that differ from the computed ones.
WITH numbered AS (SELECT *, root || '0001' AS base FROM {{ registry_rows }})
SELECT tax_id AS computed, cnpj AS declared, count(*) AS row_count, min(day) AS first_seen, max(day) AS last_seen
FROM {{ with_tax_id }}
WHERE tax_id != cnpj
GROUP BY ALL
