-- The versions that the rows of `observed` give, by `cnpj`, `address_type`, `branch_code` and `seen_at`.
WITH daily AS (
    SELECT cnpj, address_type, branch_code, seen_at::DATE AS registration_date, street, complement, number,
        neighborhood, city, state, postalcode
    FROM observed
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cnpj, address_type, branch_code, seen_at::DATE
        ORDER BY seen_at DESC, street DESC, complement DESC, number DESC, neighborhood DESC, city DESC, state DESC,
            postalcode DESC
    )
), starts AS (
    SELECT *, row(street, complement, number, neighborhood, city, state, postalcode) AS address
    FROM daily
    QUALIFY address IS DISTINCT FROM
        lag(address) OVER (PARTITION BY cnpj, address_type, branch_code ORDER BY registration_date)
)
SELECT cnpj, address_type, registration_date,
    lead(registration_date) OVER (PARTITION BY cnpj, address_type, branch_code ORDER BY registration_date) - 1
        AS date_end,
    street, complement, number, neighborhood, city, state, postalcode, branch_code
FROM starts
