-- What follows house numbers, counted and ranked.
WITH staged AS {{ address_rows }},
tails AS (SELECT regexp_replace(tail, '^([^\pL\pM\pN]|[ºª])+', '') AS tail FROM {{ split_addresses }})
SELECT tail, count(*) AS freq, rank() OVER (ORDER BY count(*) DESC) AS freq_rank
FROM tails
WHERE tail != ''
GROUP BY tail
