-- Branch rows that have a key and a valid day.
SELECT * FROM {{ branch_rows }} WHERE trim(cnpj, ' ') != '' AND trim(sequencial_cnpj, ' ') != '' AND day IS NOT NULL
