-- The rows of `incoming` that equal no row of `staging` in the columns other than the date.
SELECT * EXCLUDE (identity)
FROM (SELECT *, to_json([*COLUMNS(* EXCLUDE (data))]) AS identity FROM incoming)
WHERE identity NOT IN (SELECT to_json([*COLUMNS(* EXCLUDE (data))]) FROM staging)
