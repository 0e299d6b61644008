-- The registry with all text normalised.
SELECT nullif(upper(translate(strip_accents(trim(COLUMNS(*), ' ')), 'ºª', 'OA')), '')
FROM info_cadastral_entidades
