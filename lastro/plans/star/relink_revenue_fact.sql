-- Each fact with the version of the merged company history that is valid on its date.
SELECT fact.id, fact.cnpj, date, company.id AS company_id, registration_date AS company_from,
    fact.company_from AS old_company_from, registration_name, legal_status, net_income,
    if(registration_date IS NOT DISTINCT FROM fact.company_from, 'kept', 'relinked') AS action
FROM {{ revenue_fact }} AS fact
LEFT JOIN {{ company_dimension_merge }} AS company
    ON company.cnpj = fact.cnpj AND date BETWEEN registration_date AND coalesce(date_end, 'infinity')
