-- uses: text_counts
WITH based AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM text_counts
), signals AS (
    SELECT doc_id, lang, source, unnest([1, 2, 3, 4]) AS place,
           unnest(['word_length', 'symbols', 'repeated_lines', 'repeated_words']) AS signal,
           unnest([word_chars / n_words, n_symbols / n_words, n_dup_lines / n_lines,
                   n_repeat_words / n_words]) AS reading,
           unnest([0.4, 0.03, 0.1, 0.1])::DOUBLE AS min_spread
    FROM based WHERE NOT base_failed
), bucketed AS (
    SELECT *, 1.01::DOUBLE / 0.99 AS growth,
           2 * pow(growth, ceil(ln(greatest(reading, 1e-9)) / ln(growth))) / (growth + 1) AS rounded
    FROM signals
), fenced AS (
    SELECT *, if(count(*) OVER own >= 30, quantile_disc(rounded, [0.25, 0.75]) OVER own,
                 quantile_disc(rounded, [0.25, 0.75]) OVER (PARTITION BY lang, signal)) AS quartiles
    FROM bucketed WINDOW own AS (PARTITION BY lang, source, signal)
), beyond AS (
    SELECT doc_id, string_agg(signal, ',' ORDER BY place) AS names
    FROM (SELECT *, 3 * greatest(quartiles[2] - quartiles[1], min_spread) AS margin FROM fenced)
    WHERE reading > quartiles[2] + margin OR (place = 1 AND reading < quartiles[1] - margin)
    GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND names IS NULL AS kept, ifnull(names, '') AS outliers
FROM based LEFT JOIN beyond USING (doc_id)
