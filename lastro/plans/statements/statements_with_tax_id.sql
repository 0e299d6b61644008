-- Statement rows with their institution's head-office tax ID.
WITH numbered AS (SELECT *, root || '0001' AS base FROM {{ statement_rows }})
SELECT * FROM {{ with_tax_id }}
