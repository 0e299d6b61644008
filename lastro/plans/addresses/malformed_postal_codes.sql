-- Postal codes with stray characters.
SELECT source, cnpj, replace(cep, '-', '') AS postalcode, count(*) AS row_count
FROM {{ address_rows }}
WHERE regexp_matches(cep, '[^-0-9A-Za-z]')
GROUP BY ALL
