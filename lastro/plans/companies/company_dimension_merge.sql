-- The company history of the registry and the replies together, compared with that of the registry alone.
WITH stored AS {{ company_dimension }},
merged AS (
    WITH registry AS (
        SELECT *, 0 AS precedence FROM info_cadastral_entidades
        UNION ALL BY NAME SELECT *, 1 AS precedence FROM {{ registry_records }}
    )
    SELECT * FROM {{ company_versions }}
)
SELECT version.*,
    CASE
        WHEN stored.id IS NULL THEN 'inserted'
        WHEN version IS DISTINCT FROM stored THEN 'updated'
        ELSE 'kept'
    END AS action
FROM {{ continued_ids }} AS version LEFT JOIN stored ON stored.id = version.id
