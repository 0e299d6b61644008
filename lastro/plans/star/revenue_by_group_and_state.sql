-- Revenue and profit per period, group, head office's state and control type.
SELECT period AS date, CASE WHEN trim(conglomerado, ' ') != '' THEN conglomerado END AS conglomerate_name, state,
    control_type, count(*) AS institutions, sum(own_revenue)::DECIMAL(30, 2) AS revenue,
    sum(own_income)::DECIMAL(30, 2) AS net_income
FROM {{ statement_totals }}
LEFT JOIN {{ address_dimension }} AS address
    ON address.cnpj = root AND period BETWEEN address.registration_date AND coalesce(address.date_end, 'infinity')
LEFT JOIN {{ company_dimension }} AS company
    ON company.cnpj[:8] = root AND period BETWEEN company.registration_date AND coalesce(company.date_end, 'infinity')
GROUP BY ALL
