-- The reconciliation counted by presence.
SELECT count(*) FILTER (presence = 'statement_only') AS statement_only,
    count(*) FILTER (presence = 'registry_only') AS registry_only,
    count(*) FILTER (presence = 'both') AS in_both,
    count(*) FILTER (presence = 'unclassified') AS unclassified,
    count(*) AS total
FROM {{ reconcile_registry }}
