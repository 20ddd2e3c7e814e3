-- Each distinct answer cleaned: lower case, symbols deleted, split on whitespace,
-- stop words dropped, synonyms mapped once, nouns reduced to their base form.
WITH answers AS (
    SELECT DISTINCT submission_id, answer FROM submissions WHERE answer IS NOT NULL
),
toks AS (
    SELECT submission_id,
           regexp_extract_all(
               regexp_replace(lower(answer), '[^\p{L}\p{N}\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'),
               '[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS tokens
    FROM answers
),
exploded AS (
    SELECT submission_id, unnest(tokens) AS tok, unnest(range(1, len(tokens) + 1)) AS pos FROM toks
),
kept AS (SELECT * FROM exploded WHERE tok NOT IN (SELECT word FROM stop_words)),
syn AS (
    SELECT k.submission_id, k.pos, coalesce(s.replacement, k.tok) AS tok
    FROM kept k LEFT JOIN synonyms s ON s.word = k.tok
),
rules(suffix, repl) AS (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'),
           ('shes', 'sh'), ('men', 'man'), ('ies', 'y')
),
cand AS (
    SELECT submission_id, pos, tok, tok AS c FROM syn
    UNION ALL
    SELECT s.submission_id, s.pos, s.tok, e.lemma FROM syn s JOIN lemma_exceptions e ON e.form = s.tok
    UNION ALL
    SELECT s.submission_id, s.pos, s.tok, left(s.tok, length(s.tok) - length(r.suffix)) || r.repl
    FROM syn s JOIN rules r ON ends_with(s.tok, r.suffix)
    WHERE s.tok NOT IN (SELECT form FROM lemma_exceptions)
),
best AS (
    SELECT submission_id, pos, tok,
           min(struct_pack(n := length(c), c := c)) FILTER (WHERE c IN (SELECT lemma FROM noun_lemmas)) AS pick
    FROM cand GROUP BY submission_id, pos, tok
),
words AS (SELECT submission_id, pos, coalesce(pick.c, tok) AS word FROM best)
SELECT a.submission_id,
       coalesce(string_agg(w.word, ' ' ORDER BY w.pos), '') AS text
FROM answers a LEFT JOIN words w ON w.submission_id = a.submission_id
GROUP BY a.submission_id
