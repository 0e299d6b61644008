-- The rows of `numbered` with the `tax_id` that their 12-digit `base` gives.
WITH first_pass AS (
    SELECT *, list_sum([base[i]::INT * [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2][i] FOR i IN range(1, 13)]) % 11 AS r1,
        base || CASE WHEN r1 < 2 THEN 0 ELSE 11 - r1 END AS longer
    FROM numbered
), second_pass AS (
    SELECT *, list_sum([longer[i]::INT * [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2][i] FOR i IN range(1, 14)]) % 11 AS r2
    FROM first_pass
)
SELECT * EXCLUDE (base, r1, longer, r2), longer || CASE WHEN r2 < 2 THEN 0 ELSE 11 - r2 END AS tax_id
FROM second_pass
