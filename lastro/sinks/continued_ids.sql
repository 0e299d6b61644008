-- The versions in `merged`, each with the id that it has in `stored` or else the next free one.
SELECT
    coalesce(
        stored.id,
        (SELECT coalesce(max(id), 0) FROM stored)
            + row_number() OVER (PARTITION BY stored.id IS NULL ORDER BY cnpj, registration_date)
    ) AS id,
    merged.*
FROM merged LEFT JOIN stored USING (cnpj, registration_date)
