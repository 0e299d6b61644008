-- Branch rows with their padded root, padded branch code and day, each null if malformed.
SELECT *,
    CASE WHEN regexp_full_match(trim(cnpj, ' '), '[0-9]{1,8}') THEN lpad(trim(cnpj, ' '), 8, '0') END AS root,
    CASE WHEN regexp_full_match(trim(sequencial_cnpj, ' '), '[0-9]{1,4}')
        THEN lpad(trim(sequencial_cnpj, ' '), 4, '0') END AS branch_code,
    CASE WHEN regexp_full_match(data, '\d{4}-\d\d-\d\d') AND data >= '0001' THEN TRY_CAST(data AS DATE) END AS day
FROM agencias
