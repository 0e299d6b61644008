-- Roots connected by shared e-mail addresses or phone numbers.
WITH holdings AS (
    SELECT lpad(trim(cnpj, ' '), 8, '0') AS root,
        unnest([
            'email ' || lower(nullif(trim(email, ' '), '')),
            'phone ' || to_json(nullif(trim(ddd, ' '), '')) || nullif(trim(telefone, ' '), '')
        ]) AS token
    FROM {{ head_office_rows }}
    WHERE regexp_full_match(trim(cnpj, ' '), '[0-9]{1,8}')
)
SELECT root, least_root AS cluster_root, roots AS cluster_size FROM {{ connected_roots }}
