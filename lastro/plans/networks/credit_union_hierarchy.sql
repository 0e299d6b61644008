-- Each union's chain of parents, followed one step at a time.
WITH RECURSIVE unions AS (
    SELECT lpad(trim(cnpj, ' '), 8, '0') AS root,
        CASE WHEN regexp_full_match(trim(filiacao, ' '), '[0-9]{1,8}') THEN lpad(trim(filiacao, ' '), 8, '0') END
            AS parent_root
    FROM cooperativas_credito
    WHERE regexp_full_match(trim(cnpj, ' '), '[0-9]{1,8}')
    QUALIFY row_number() OVER (PARTITION BY root ORDER BY data DESC, filiacao DESC) = 1
), walks (root, reached, path) AS (
    SELECT root, root, [root] FROM unions
    UNION ALL
    SELECT walks.root, parent_root, list_append(path, parent_root)
    FROM walks JOIN unions ON unions.root = reached
    WHERE NOT list_contains(path, parent_root)
), ends AS (
    SELECT walks.root, reached, len(path) - 1 AS steps,
        CASE WHEN last.root IS NULL THEN 'dangling' WHEN last.parent_root IS NULL THEN 'ok' ELSE 'cycle' END AS status
    FROM walks LEFT JOIN unions AS last ON last.root = reached
    QUALIFY row_number() OVER (PARTITION BY walks.root ORDER BY len(path) DESC) = 1
), followers AS (SELECT reached AS root, count(*) - 1 AS members_below FROM walks GROUP BY reached)
SELECT root, parent_root, status, CASE WHEN status != 'cycle' THEN reached END AS top_root,
    CASE WHEN status != 'cycle' THEN steps::INT END AS depth, members_below
FROM unions JOIN ends USING (root) JOIN followers USING (root)
