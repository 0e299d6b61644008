-- The distinct normalised head-office rows of each feed and day.
WITH shared AS (
    SELECT source, data::DATE AS day, cnpj, nome_instituicao, segmento, endereco, complemento, bairro,
        replace(cep, '-', '') AS cep, municipio, uf, ddd, telefone, email, sitio_internet, municipio_ibge
    FROM {{ head_office_rows }}
), cleaned AS (
    SELECT source, day,
        nullif(upper(translate(strip_accents(trim(COLUMNS(* EXCLUDE (source, day)), ' ')), 'ºª', 'OA')), '')
    FROM shared
)
SELECT *, count(*) AS copies FROM cleaned GROUP BY ALL
