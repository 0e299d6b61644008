-- Every distinct raw address, cut at its house number.
WITH staged AS (SELECT DISTINCT endereco FROM {{ address_rows }} WHERE endereco IS NOT NULL)
SELECT * FROM {{ split_addresses }}
