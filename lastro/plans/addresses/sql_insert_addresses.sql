-- Each institution's distinct addresses with their first day.
SELECT cnpj, 'SEDE' AS address_type, min(data)::DATE AS registration_date, NULL::DATE AS date_end,
    street, complement, number, neighborhood, city, state, postalcode, NULL::VARCHAR AS branch_code
FROM {{ clean_addresses }}
GROUP BY ALL
