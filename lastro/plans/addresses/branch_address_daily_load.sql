-- All address versions; a branch's are inserted after its mark, and one that is open at the mark may be closed.
WITH logged AS (
    SELECT max(load_date) AS mark FROM dw_load_control WHERE table_name = 'dim_endereco' AND data_type = 'agencia'
), labelled AS (
    SELECT * EXCLUDE (id, mark),
        CASE
            WHEN address_type = 'SEDE' THEN 'kept'
            WHEN mark IS NULL OR registration_date > mark THEN 'inserted'
            WHEN date_end >= mark THEN 'closed'
            ELSE 'kept'
        END AS action
    FROM {{ address_dimension_with_branches }}, logged
)
SELECT row_number() OVER (ORDER BY action = 'inserted', cnpj, address_type, branch_code, registration_date) AS id, *
FROM labelled
