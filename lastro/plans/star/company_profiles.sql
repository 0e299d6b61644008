-- Each company's open version with its open address and its latest statement's group.
WITH standing AS (
    SELECT root, period AS last_period, nullif(trim(tcb, ' '), '') AS consolidation_type,
        upper(nullif(trim(conglomerado, ' '), '')) AS conglomerate
    FROM {{ clean_statements }}
    QUALIFY period = max(period) OVER (PARTITION BY root)
), led AS (SELECT DISTINCT upper(trim(name, ' ')) AS conglomerate, conglomerate_cnpj FROM {{ conglomerate_leaders }})
SELECT company.cnpj, entity_type, control_type, legal_status, registration_name, company_name, company_type, city,
    state, last_period, consolidation_type, conglomerate, conglomerate_cnpj,
    company.cnpj IS NOT DISTINCT FROM conglomerate_cnpj AS is_conglomerate_leader
FROM {{ company_dimension }} AS company
LEFT JOIN {{ address_dimension }} AS address ON address.cnpj = company.cnpj[:8] AND address.date_end IS NULL
LEFT JOIN standing ON root = company.cnpj[:8]
LEFT JOIN led USING (conglomerate)
WHERE company.date_end IS NULL
