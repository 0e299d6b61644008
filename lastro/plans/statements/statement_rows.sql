-- Statement rows with their padded root and period, each null if malformed.
SELECT *,
    CASE WHEN regexp_full_match(trim(codigo, ' '), '[0-9]{1,8}') THEN lpad(trim(codigo, ' '), 8, '0') END AS root,
    CASE WHEN regexp_full_match(data, '(0[1-9]|1[0-2])/\d{4}') AND data NOT LIKE '%/0000'
        THEN make_date(data[4:]::INT, data[:2]::INT, 1) END AS period
FROM demonstracao_resultado_receita_lucro
