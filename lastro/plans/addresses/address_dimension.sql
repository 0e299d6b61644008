-- The history of every head office's address, numbered by key and day.
WITH head_offices AS {{ head_office_rows }}
SELECT row_number() OVER (ORDER BY cnpj, registration_date) AS id, * FROM {{ head_office_versions }}
