-- The expected days and quarters with their loaded rows and the gaps between them.
WITH expected (series, day, label, stored_as) AS (
    SELECT 'registry', day::DATE, strftime(day, '%m-%d-%Y'), strftime(day, '%Y-%m-%d')
    FROM generate_series(DATE '2017-01-01', DATE '2024-05-08', INTERVAL 1 DAY) AS days (day)
    UNION ALL
    SELECT 'statements', day::DATE, strftime(day, '%m/%Y'), strftime(day, '%m/%Y')
    FROM generate_series(DATE '2000-03-01', DATE '2024-03-01', INTERVAL 3 MONTH) AS days (day)
), loaded (series, stored_as) AS (
    SELECT 'registry', data FROM info_cadastral_entidades
    UNION ALL SELECT 'statements', data FROM demonstracao_resultado_receita_lucro
), counted AS (
    SELECT series, day, label, count(loaded.stored_as) AS row_count
    FROM expected LEFT JOIN loaded USING (series, stored_as)
    GROUP BY ALL
), islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY series ORDER BY day)
            - row_number() OVER (PARTITION BY series, row_count ORDER BY day) AS island
    FROM counted
)
SELECT * EXCLUDE (island),
    CASE WHEN row_count = 0 THEN count(*) OVER (PARTITION BY series, row_count, island) ELSE 0 END::INT AS gap_length
FROM islands
