-- Totals per period over each report's latest download.
SELECT
    CASE WHEN regexp_full_match(data, '(0[1-9]|1[0-2])/\d{4}') AND data NOT LIKE '%/0000'
        THEN make_date(data[4:]::INT, data[:2]::INT, 1) END AS period,
    count(DISTINCT file_id) AS files, count(*) AS row_count,
    coalesce(sum(receitas_intermediacao_financeira_soma_a1_a2_a3_a4_a5_a6), 0)::DECIMAL(30, 2)
        AS intermediation_revenue,
    coalesce(sum(lucro_liquido_soma_g_h_i), 0)::DECIMAL(30, 2) AS net_income
FROM {{ latest_report_rows }}
GROUP BY ALL
