-- The rows of `registry` with their padded root and day, each null if malformed.
SELECT *,
    CASE WHEN regexp_full_match(trim(cnpj_raiz, ' '), '[0-9]{1,8}') THEN lpad(trim(cnpj_raiz, ' '), 8, '0') END AS root,
    CASE WHEN regexp_full_match(data, '\d{4}-\d\d-\d\d') AND data >= '0001' THEN TRY_CAST(data AS DATE) END AS day
FROM registry
