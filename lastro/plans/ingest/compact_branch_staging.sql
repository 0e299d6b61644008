-- Each distinct branch record with its first and last day and its copies.
SELECT * EXCLUDE (data, root, branch_code, day), min(day) AS first_seen, max(day) AS last_seen, count(*) AS copies
FROM {{ branch_rows }}
GROUP BY ALL
