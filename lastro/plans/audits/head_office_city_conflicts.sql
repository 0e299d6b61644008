-- Feed days whose city differs from the registry's latest one by then.
WITH feeds AS (
    SELECT DISTINCT
        CASE WHEN regexp_full_match(trim(cnpj, ' '), '[0-9]{1,8}') THEN lpad(trim(cnpj, ' '), 8, '0') END AS root,
        data::DATE AS day, nullif(trim(municipio_ibge, ' '), '') AS feed_city
    FROM {{ head_office_rows }}
), listed AS (
    SELECT root, day AS registry_day, max(trim(codigo_municipio_sede, ' ')) AS registry_city
    FROM {{ registry_rows }}
    WHERE trim(codigo_municipio_sede, ' ') != ''
    GROUP BY ALL
)
SELECT root, day, feed_city, registry_day, registry_city
FROM feeds JOIN listed USING (root)
WHERE registry_day <= day
QUALIFY registry_day = max(registry_day) OVER (PARTITION BY root, day) AND feed_city != registry_city
