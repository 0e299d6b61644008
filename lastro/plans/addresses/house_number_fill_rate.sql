-- The share of addresses with a house number, per feed and overall.
WITH staged AS {{ address_rows }},
feeds (name) AS (
    VALUES ('bancos'), ('cooperativas_credito'), ('sociedades'), ('administradoras_consorcio'), ('agencias'), ('all')
)
SELECT name AS source, count(split.source) AS total_rows, count(number_text) AS with_number,
    total_rows - with_number AS without_number,
    100 * with_number / nullif(total_rows, 0) AS with_pct,
    100 * without_number / nullif(total_rows, 0) AS without_pct
FROM feeds LEFT JOIN {{ split_addresses }} AS split ON name IN (split.source, 'all')
GROUP BY name
