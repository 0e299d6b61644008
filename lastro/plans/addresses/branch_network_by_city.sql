-- Each city's branches, institutions and leader.
WITH latest AS (
    SELECT root, trim(cod_ibge_municipio, ' ') AS city_code
    FROM {{ branch_rows }}
    WHERE root IS NOT NULL AND branch_code IS NOT NULL AND day IS NOT NULL AND city_code != ''
    QUALIFY row_number() OVER (PARTITION BY root, branch_code ORDER BY day DESC, city_code DESC) = 1
), networks AS (SELECT city_code, root, count(*) AS size FROM latest GROUP BY ALL)
SELECT city_code, sum(size)::BIGINT AS branches, count(*) AS institutions,
    first(root ORDER BY size DESC, root) AS leader_root, max(size) AS leader_branches
FROM networks
GROUP BY ALL
