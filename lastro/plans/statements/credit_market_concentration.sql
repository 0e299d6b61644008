-- Concentration of credit income per period and state.
WITH competitors AS (
    SELECT period, upper(nullif(trim(uf, ' '), '')) AS state,
        coalesce('group ' || nullif(trim(codigo_conglomerado_financeiro, ' '), ''), 'root ' || root) AS competitor,
        sum(rendas_operacoes_credito_a1) AS income
    FROM {{ clean_statements }}
    WHERE rendas_operacoes_credito_a1 > 0
    GROUP BY ALL
), shares AS (
    SELECT *, income::DOUBLE / (sum(income) OVER (PARTITION BY period, state))::DOUBLE AS portion,
        row_number() OVER (PARTITION BY period, state ORDER BY income DESC) AS place
    FROM competitors
)
SELECT period, state, count(*) AS competitors, sum(income)::DECIMAL(30, 2) AS credit_revenue,
    sum(portion * portion) AS hhi, sum(portion) FILTER (place <= 5) AS top5_share
FROM shares
GROUP BY ALL
