-- Revenue and profit per period and head office's state.
SELECT period AS date, state, count(*) AS institutions, count(*) FILTER (own_income < 0) AS loss_makers,
    sum(own_revenue)::DECIMAL(30, 2) AS revenue, sum(own_income)::DECIMAL(30, 2) AS net_income
FROM {{ statement_totals }}
LEFT JOIN {{ address_dimension }} ON cnpj = root AND period BETWEEN registration_date AND coalesce(date_end, 'infinity')
GROUP BY ALL
