-- Every head-office row with its standardised address.
WITH staged AS {{ head_office_rows }}
SELECT source, cnpj, data, street, complement, number, neighborhood, city, state, postalcode
FROM {{ standardized_addresses }}
