-- Every pair of a company version and an address version that share a day.
SELECT company.cnpj, greatest(company.registration_date, address.registration_date) AS valid_from,
    least(company.date_end, address.date_end) AS valid_to, registration_name, legal_status, street, number, city, state
FROM {{ company_dimension }} AS company
JOIN {{ address_dimension }} AS address ON address.cnpj = company.cnpj[:8]
WHERE valid_to IS NULL OR valid_from <= valid_to
