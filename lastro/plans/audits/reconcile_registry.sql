-- Each root and month of the registry or the statements, and where it is present.
WITH listed AS (
    SELECT root, date_trunc('month', day)::DATE AS period, nome_entidade
    FROM {{ registry_rows }}
    WHERE root IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY root, period ORDER BY day DESC, nome_entidade DESC) = 1
), reported AS (
    SELECT root, period, instituicao, tc, conglomerado
    FROM {{ statement_rows }}
    WHERE root IS NOT NULL AND period IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY root, period ORDER BY instituicao DESC, tc DESC, conglomerado DESC) = 1
)
SELECT root, year(period)::INT AS year, month(period)::INT AS month, nome_entidade, instituicao, tc, conglomerado,
    CASE
        WHEN trim(nome_entidade, ' ') != '' AND trim(instituicao, ' ') != '' THEN 'both'
        WHEN trim(nome_entidade, ' ') != '' AND instituicao IS NULL THEN 'registry_only'
        WHEN trim(instituicao, ' ') != '' AND nome_entidade IS NULL THEN 'statement_only'
        ELSE 'unclassified'
    END AS presence
FROM listed FULL JOIN reported USING (root, period)
