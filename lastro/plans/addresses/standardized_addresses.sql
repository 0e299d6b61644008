-- The rows of `staged` with the seven address columns.
WITH parts AS (
    SELECT *,
        regexp_replace(ltrim(head, ' '), '([^\pL\pM\pN]|[ºª])+$', '') AS street,
        concat_ws(' - ', nullif(regexp_replace(tail, '^([^\pL\pM\pN]|[ºª])+', ''), ''), nullif(complemento, ''))
            AS complement,
        TRY_CAST(
            CASE WHEN number_text LIKE '%.___' THEN replace(number_text, '.', '') ELSE split_part(number_text, '.',
                1) END
            AS INT
        ) AS number,
        bairro AS neighborhood, municipio AS city, uf AS state, replace(cep, '-', '') AS postalcode
    FROM {{ split_addresses }}
)
SELECT * EXCLUDE (street, complement, city, state),
    nullif(upper(translate(strip_accents(COLUMNS(['street', 'complement', 'city', 'state'])), 'ºª', 'OA')), '')
FROM parts
