-- Registry rows with their padded root and day.
WITH registry AS (SELECT * FROM info_cadastral_entidades)
SELECT * FROM {{ with_root_and_day }}
