-- Consolidated table: every coded row's response cleaned, empty texts dropped,
-- each label summed per distinct cleaned response (0 when the response never has it).
{sheet},
coded AS (
    SELECT s.file_id, s.row_no, s.response, s.label, s.value
    FROM parsed s ANTI JOIN bad_rows b ON s.file_id = b.file_id AND s.row_no = b.row_no
),
answers AS (
    SELECT DISTINCT CAST(file_id AS VARCHAR) || ':' || CAST(row_no AS VARCHAR) AS rid, response AS answer
    FROM coded
),
toks AS (
    SELECT rid,
           regexp_extract_all(
               regexp_replace(lower(answer), '[^\p{L}\p{N}\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'),
               '[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS tokens
    FROM answers
),
exploded AS (
    SELECT rid, unnest(tokens) AS tok, unnest(range(1, len(tokens) + 1)) AS pos FROM toks
),
kept AS (SELECT * FROM exploded WHERE tok NOT IN (SELECT word FROM stop_words)),
syn AS (
    SELECT k.rid, k.pos, coalesce(s.replacement, k.tok) AS tok
    FROM kept k LEFT JOIN synonyms s ON s.word = k.tok
),
rules(suffix, repl) AS (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'),
           ('shes', 'sh'), ('men', 'man'), ('ies', 'y')
),
cand AS (
    SELECT rid, pos, tok, tok AS c FROM syn
    UNION ALL
    SELECT s.rid, s.pos, s.tok, e.lemma FROM syn s JOIN lemma_exceptions e ON e.form = s.tok
    UNION ALL
    SELECT s.rid, s.pos, s.tok, left(s.tok, length(s.tok) - length(r.suffix)) || r.repl
    FROM syn s JOIN rules r ON ends_with(s.tok, r.suffix)
    WHERE s.tok NOT IN (SELECT form FROM lemma_exceptions)
),
best AS (
    SELECT rid, pos, tok,
           min(struct_pack(n := length(c), c := c)) FILTER (WHERE c IN (SELECT lemma FROM noun_lemmas)) AS pick
    FROM cand GROUP BY rid, pos, tok
),
words AS (SELECT rid, pos, coalesce(pick.c, tok) AS word FROM best),
cleaned AS (
    SELECT a.rid, coalesce(string_agg(w.word, ' ' ORDER BY w.pos), '') AS text
    FROM answers a LEFT JOIN words w ON w.rid = a.rid
    GROUP BY a.rid
),
rows AS (
    SELECT c.text AS response, d.label, d.value
    FROM coded d JOIN cleaned c ON c.rid = CAST(d.file_id AS VARCHAR) || ':' || CAST(d.row_no AS VARCHAR)
    WHERE c.text <> ''
),
labels AS (SELECT DISTINCT label FROM coded WHERE label IS NOT NULL),
responses AS (SELECT DISTINCT response FROM rows)
SELECT r.response, l.label,
       CAST(coalesce((SELECT sum(x.value) FROM rows x WHERE x.response = r.response AND x.label = l.label), 0) AS BIGINT) AS value
FROM responses r CROSS JOIN labels l
