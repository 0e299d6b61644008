-- The address columns of head offices and branches.
SELECT source, cnpj, endereco, cep FROM {{ head_office_rows }}
UNION ALL
SELECT 'agencias', cnpj, endereco, cep FROM agencias
