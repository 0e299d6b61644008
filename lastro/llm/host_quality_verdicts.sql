-- The rule metrics of each text, a beta prior from all sources' failure rates, and each document's verdict.
WITH words AS MATERIALIZED (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), runs AS (
    SELECT
        doc_id,
        place,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM words
    QUALIFY place <= n_words - 7
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) AS steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
), measured AS (
    SELECT
        doc_id,
        source AS host,
        coalesce(n_words, 0) AS n_words,
        coalesce(word_chars, 0)::BIGINT AS word_chars,
        length(regexp_replace(coalesce(text, ''), '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM documents
    LEFT JOIN (SELECT doc_id, count(*) AS n_words, sum(length(word)) AS word_chars FROM words GROUP BY doc_id) USING (doc_id)
    LEFT JOIN lines USING (doc_id)
    LEFT JOIN repeats USING (doc_id)
), checked AS MATERIALIZED (
    SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, concat_ws(
        ',',
        if(n_words < 20, 'too_short', NULL),
        if(100 * n_repeat_words > 30 * n_words, 'repetitive', NULL),
        if(10 * n_symbols > n_words, 'symbol_heavy', NULL),
        if(20 * n_dup_lines > n_words, 'repeated_lines', NULL),
        if(word_chars NOT BETWEEN 2 * n_words AND 12 * n_words, 'odd_word_length', NULL)
    ) AS failed_rules
    FROM measured
), hosts AS (
    SELECT host, count(*) AS n_docs, count_if(failed_rules != '') AS failures FROM checked WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT
        avg(failures / n_docs) AS mean,
        avg(1 / n_docs) AS chance,
        (var_samp(failures / n_docs) / nullif(mean * (1 - mean), 0) - chance) / nullif(1 - chance, 0) AS correlation,
        if(correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS strength
    FROM hosts
), rates AS (
    SELECT host, (failures + mean * strength) / (n_docs + strength) AS failure_rate FROM hosts, prior
), judged AS (
    SELECT *, CASE WHEN failure_rate > 0.6 THEN 'blocked' WHEN failure_rate < 0.05 THEN 'trusted' ELSE 'ordinary' END AS host_verdict
    FROM checked LEFT JOIN rates USING (host)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND (host_verdict = 'trusted' OR host_verdict = 'ordinary' AND failed_rules = '') AS kept,
    failed_rules, host, failure_rate, host_verdict
FROM judged
