-- The greatest statement row of each root and period.
WITH placed AS (SELECT * FROM {{ statement_rows }} WHERE root IS NOT NULL AND period IS NOT NULL),
greatest_rows AS (SELECT DISTINCT ON (root, period) * FROM placed ORDER BY ALL DESC NULLS LAST),
figures AS (
    SELECT root, period,
        to_json([*COLUMNS(* EXCLUDE (
            root, period, instituicao, codigo, conglomerado, codigo_conglomerado_financeiro,
                codigo_conglomerado_prudencial, tcb, tc, ti, cidade, uf, data
        ))]::VARCHAR[]) AS amounts
    FROM placed
), counts AS (
    SELECT root, period, count(*) AS source_rows, count(DISTINCT amounts) > 1 AS conflicting FROM figures GROUP BY ALL
)
SELECT root, period, * EXCLUDE (root, period, codigo, data) FROM greatest_rows JOIN counts USING (root, period)
