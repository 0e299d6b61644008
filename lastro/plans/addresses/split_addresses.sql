-- The rows of `staged` with `endereco` expanded and cut at its house number.
WITH expansions AS (
    SELECT *,
        endereco.regexp_replace('^R\.? ', 'RUA ').regexp_replace('^AV\.? ', 'AVENIDA ')
            .regexp_replace('^TV\.? ', 'TRAVESSA ').regexp_replace('^PC ', 'PRACA ') AS expanded
    FROM staged
), matches AS (
    SELECT *,
        CASE
            WHEN regexp_matches(expanded, 'BR |BR/|RODOVIA|\d-\d')
                OR (expanded LIKE '%QUADRA%' AND expanded NOT LIKE '%LOTE%')
                OR regexp_matches(expanded, '^(AREA|ACESSO|ACAMPAMENTO|AEROPORTO|ALAMEDA|AVENIDA|BLOCO|CANAL'
                    || '|CONDOMINIO|DISTRITO|ESTRADA|RUA|VIA|TRAVESSA) \d')
                THEN NULL
            WHEN expanded LIKE '%QUADRA%'
                THEN regexp_extract(expanded, '(?s)^(.+?LOTE )(\d+)(.*)', ['head', 'digits', 'tail'])
            WHEN regexp_matches(expanded, 'N |N[.º]$') AND regexp_matches(expanded, 'N[ .º]?\d')
                THEN regexp_extract(expanded, '(?s)^(.*?N[ .º]?)(\d+)(.*)', ['head', 'digits', 'tail'])
            ELSE regexp_extract(expanded, '(?s)^(.*?)(\d+(?:\.\d+)?)(.*)', ['head', 'digits', 'tail'])
        END AS cut
    FROM expansions
)
SELECT * EXCLUDE (cut),
    CASE WHEN cut.digits != '' THEN cut.head ELSE expanded END AS head,
    nullif(cut.digits, '') AS number_text,
    CASE WHEN cut.digits != '' THEN cut.tail END AS tail
FROM matches
