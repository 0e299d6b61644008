-- The open version of every head office.
SELECT cnpj, registration_date, street, complement, number, neighborhood, city, state, postalcode
FROM {{ address_dimension }}
WHERE date_end IS NULL
