-- The address history of the staged rows and of those added through the last day on which all feeds answered.
WITH complete_days AS (
    SELECT fetched_at::DATE AS day
    FROM {{ usable_replies }}
    WHERE entity_set IN ('SedesBancoComMultCE', 'SedesCooperativas', 'SedesSociedades', 'SedesConsorcios')
    GROUP BY ALL
    HAVING count(DISTINCT entity_set) = 4
), added AS (
    {{ ingest_banks }}
    UNION ALL BY NAME {{ ingest_credit_unions }}
    UNION ALL BY NAME {{ ingest_finance_companies }}
    UNION ALL BY NAME {{ ingest_consortium_admins }}
), stored AS {{ address_dimension }},
merged AS (
    WITH head_offices AS (
        {{ head_office_rows }}
        UNION ALL BY NAME SELECT * FROM added WHERE data::DATE <= (SELECT max(day) FROM complete_days)
    )
    SELECT * FROM {{ head_office_versions }}
)
SELECT * FROM {{ continued_ids }}
