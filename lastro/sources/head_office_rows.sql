-- The four head-office tables as one.
SELECT 'bancos' AS source, * FROM bancos
UNION ALL BY NAME
SELECT 'cooperativas_credito' AS source, * EXCLUDE (nome), nome AS nome_instituicao FROM cooperativas_credito
UNION ALL BY NAME
SELECT 'sociedades' AS source, * FROM sociedades
UNION ALL BY NAME
SELECT 'administradoras_consorcio' AS source, * FROM administradoras_consorcio
