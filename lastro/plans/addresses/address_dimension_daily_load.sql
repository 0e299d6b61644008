-- All address versions; those after the mark are inserted, and those open at the mark may be closed.
WITH labelled AS (
    SELECT * EXCLUDE (id, mark),
        CASE
            WHEN mark IS NULL OR registration_date > mark THEN 'inserted'
            WHEN date_end >= mark THEN 'closed'
            ELSE 'kept'
        END AS action
    FROM (SELECT *, {{ head_office_mark }} AS mark FROM {{ address_dimension }})
)
SELECT row_number() OVER (ORDER BY action = 'inserted', cnpj, registration_date) AS id, * FROM labelled
