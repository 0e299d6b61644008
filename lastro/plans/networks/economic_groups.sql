-- Roots connected by shared financial or prudential conglomerate codes.
WITH holdings AS (
    SELECT root,
        unnest([
            'financial ' || nullif(trim(codigo_conglomerado_financeiro, ' '), ''),
            'prudential ' || nullif(trim(codigo_conglomerado_prudencial, ' '), '')
        ]) AS token
    FROM {{ statement_rows }}
    WHERE root IS NOT NULL
)
SELECT root, least_root AS group_root, roots AS group_size FROM {{ connected_roots }}
