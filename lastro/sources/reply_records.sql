-- One JSON record per row, with its position in its reply.
SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1)::INT AS position
FROM {{ usable_replies }}
