WITH parsed AS (
    SELECT doc_id, lang, source, ifnull(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word, 1) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parsed)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM repeated, range(3) AS steps (step) GROUP BY doc_id
)
SELECT doc_id, lang, source, len(words) AS n_words,
       ifnull(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       ifnull(n_repeat_words, 0) AS n_repeat_words, len(lines) AS n_lines
FROM parsed LEFT JOIN covered USING (doc_id)
