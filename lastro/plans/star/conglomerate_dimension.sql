-- Each distinct membership of an institution in a group.
WITH memberships AS (
    SELECT DISTINCT tax_id AS institution_cnpj, instituicao AS institution_name, NULL::VARCHAR AS conglomerate_cnpj,
        conglomerado AS name
    FROM {{ statements_with_tax_id }}
    WHERE root IS NOT NULL AND trim(conglomerado, ' ') != ''
)
SELECT row_number() OVER (ORDER BY institution_cnpj, institution_name NULLS FIRST, name) AS id, * FROM memberships
