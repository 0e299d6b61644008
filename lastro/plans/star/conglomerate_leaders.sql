-- Each membership with the leader of its group's latest period.
WITH registered AS (
    SELECT root, first(nome_entidade ORDER BY day DESC, nome_entidade DESC) AS leader_registered_name
    FROM {{ registry_rows }}
    GROUP BY root
), numbered AS (
    SELECT upper(nullif(trim(conglomerado, ' '), '')) AS conglomerate, root || '0001' AS base, leader_registered_name,
        period AS leader_as_of, own_revenue::DECIMAL(30, 2) AS leader_revenue
    FROM {{ statement_totals }} LEFT JOIN registered USING (root)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY conglomerate ORDER BY period DESC, registered.root IS NULL, own_revenue DESC, root
    )
)
SELECT institution_cnpj, institution_name, name, tax_id AS conglomerate_cnpj, leader_registered_name, leader_as_of,
    leader_revenue, institution_cnpj IS NOT DISTINCT FROM tax_id AS is_conglomerate_leader
FROM {{ conglomerate_dimension }} LEFT JOIN {{ with_tax_id }} ON conglomerate = upper(trim(name, ' '))
