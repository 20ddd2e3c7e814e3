-- Precision, recall, F1 and support per label and class (zero denominators give 0).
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
rows_t AS (
    SELECT c.text AS response, d.label, d.value, f.uploaded_at < TIMESTAMP '2026-01-01' AS is_train
    FROM coded d
    JOIN cleaned c ON c.rid = CAST(d.file_id AS VARCHAR) || ':' || CAST(d.row_no AS VARCHAR)
    JOIN survey_files f ON f.file_id = d.file_id
    WHERE c.text <> ''
),
train_resp AS (SELECT DISTINCT response FROM rows_t WHERE is_train),
test_resp AS (SELECT DISTINCT response FROM rows_t WHERE NOT is_train),
train_labels AS (SELECT DISTINCT label FROM rows_t WHERE is_train AND label IS NOT NULL),
train_sums AS (SELECT response, label, sum(value) AS v FROM rows_t WHERE is_train GROUP BY ALL),
train_cons AS (
    SELECT r.response, l.label, CAST(coalesce(s.v, 0) AS BIGINT) AS value
    FROM train_resp r CROSS JOIN train_labels l
    LEFT JOIN train_sums s ON s.response = r.response AND s.label = l.label
),
n AS (SELECT count(*) AS n FROM train_resp),
tc AS (
    SELECT response, term, count(*) AS cnt
    FROM (SELECT response, unnest(regexp_extract_all(lower(response), '[\p{L}\p{N}_]{2,}')) AS term FROM train_resp)
    GROUP BY ALL
),
vocab AS (SELECT term FROM (SELECT term, sum(cnt) AS tot FROM tc GROUP BY term) ORDER BY tot DESC, term LIMIT 5000),
vsize AS (SELECT count(*) AS v FROM vocab),
idf AS (
    SELECT t.term, ln((1 + any_value(n.n)) / (1 + count(*))) + 1 AS idf
    FROM tc t JOIN vocab v ON v.term = t.term, n GROUP BY t.term
),
w_train AS (
    SELECT response, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY response)) AS w
    FROM (SELECT tc.response, tc.term, tc.cnt * idf.idf AS raw FROM tc JOIN idf ON idf.term = tc.term)
),
ttc AS (
    SELECT response, term, count(*) AS cnt
    FROM (SELECT response, unnest(regexp_extract_all(lower(response), '[\p{L}\p{N}_]{2,}')) AS term FROM test_resp)
    GROUP BY ALL
),
w_test AS (
    SELECT response, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY response)) AS w
    FROM (SELECT ttc.response, ttc.term, ttc.cnt * idf.idf AS raw FROM ttc JOIN idf ON idf.term = ttc.term)
),
classes AS (SELECT label, value AS class, count(*) AS n_c FROM train_cons GROUP BY ALL),
nct AS (
    SELECT c.label, c.value AS class, w.term, sum(w.w) AS s
    FROM w_train w JOIN train_cons c ON c.response = w.response GROUP BY ALL
),
nc AS (SELECT label, class, sum(s) AS tot FROM nct GROUP BY ALL),
model AS (
    SELECT c.label, c.class,
           ln(c.n_c / sum(c.n_c) OVER (PARTITION BY c.label)) AS prior,
           ln(coalesce(nc.tot, 0) + vsize.v) AS den
    FROM classes c LEFT JOIN nc ON nc.label = c.label AND nc.class = c.class, vsize
),
dots AS (
    SELECT w.response, m.label, m.class, sum(w.w * (ln(coalesce(x.s, 0) + 1) - m.den)) AS dot
    FROM w_test w CROSS JOIN model m
    LEFT JOIN nct x ON x.label = m.label AND x.class = m.class AND x.term = w.term
    GROUP BY ALL
),
scores AS (
    SELECT r.response, m.label, m.class, m.prior + coalesce(d.dot, 0) AS score
    FROM test_resp r CROSS JOIN model m
    LEFT JOIN dots d ON d.response = r.response AND d.label = m.label AND d.class = m.class
),
top_scores AS (SELECT response, label, max(score) AS top FROM scores GROUP BY ALL),
chosen AS (
    SELECT s.response, s.label, min(s.class) AS predicted
    FROM scores s JOIN top_scores b ON b.response = s.response AND b.label = s.label
    WHERE s.score >= b.top - 1e-9 GROUP BY ALL
),
pred AS (SELECT response, label, CAST(predicted AS BIGINT) AS pred FROM chosen),
test_labels AS (SELECT DISTINCT label FROM rows_t WHERE NOT is_train AND label IS NOT NULL),
test_sums AS (SELECT response, label, sum(value) AS v FROM rows_t WHERE NOT is_train GROUP BY ALL),
test_cons AS (
    SELECT r.response, l.label, CAST(coalesce(s.v, 0) AS BIGINT) AS truth
    FROM test_resp r CROSS JOIN test_labels l
    LEFT JOIN test_sums s ON s.response = r.response AND s.label = l.label
),
pairs AS (SELECT t.label, t.truth, p.pred FROM test_cons t JOIN pred p ON p.response = t.response AND p.label = t.label),
cls AS (SELECT label, truth AS class FROM pairs UNION SELECT label, pred FROM pairs),
stats AS (
    SELECT c.label, c.class,
           (SELECT count(*) FROM pairs p WHERE p.label = c.label AND p.truth = c.class AND p.pred = c.class) AS hits,
           (SELECT count(*) FROM pairs p WHERE p.label = c.label AND p.pred = c.class) AS predicted,
           (SELECT count(*) FROM pairs p WHERE p.label = c.label AND p.truth = c.class) AS support
    FROM cls c
),
pr AS (
    SELECT label, class, support,
           CASE WHEN predicted = 0 THEN 0.0 ELSE hits / predicted END AS precision,
           CASE WHEN support = 0 THEN 0.0 ELSE hits / support END AS recall
    FROM stats
)
SELECT label, CAST(class AS BIGINT) AS class, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CAST(support AS BIGINT) AS support
FROM pr
