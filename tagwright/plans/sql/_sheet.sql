-- Shared CTEs: response sheets of the selected uploads, named columns and data rows.
WITH files AS (
    SELECT file_id, CAST(len(sheet_names) AS INTEGER) AS n_sheets
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY folder, file_name ORDER BY uploaded_at DESC, file_id DESC) AS rn
        FROM survey_files
        WHERE strpos(file_name, 'Final') > 0 AND NOT starts_with(file_name, '~$')
    )
    WHERE rn = 1 AND len(sheet_names) >= 1
),
markers(m) AS (
    VALUES ('N/A'), ('n/a'), ('NA'), ('<NA>'), ('None'), ('NULL'), ('null'), ('NaN'), ('nan'),
           ('-NaN'), ('-nan'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('1.#IND'), ('-1.#IND'),
           ('1.#QNAN'), ('-1.#QNAN')
),
cells AS (
    SELECT DISTINCT c.file_id, c.row_no, c.col_no, c.cell_type,
           CASE WHEN c.value IN (SELECT m FROM markers) THEN NULL ELSE c.value END AS value
    FROM sheet_cells c JOIN files f ON c.file_id = f.file_id AND c.sheet_no = f.n_sheets
),
dims AS (SELECT file_id, max(row_no) AS max_row, max(col_no) AS max_col FROM cells GROUP BY file_id),
cols AS (SELECT file_id, unnest(range(1, max_col + 1)) AS col_no FROM dims),
raw_names AS (
    SELECT cols.file_id, cols.col_no,
           CASE WHEN h.value IS NULL OR h.value = '' THEN 'Unnamed: ' || CAST(cols.col_no - 1 AS VARCHAR)
                ELSE h.value END AS raw
    FROM cols LEFT JOIN cells h ON h.file_id = cols.file_id AND h.row_no = 1 AND h.col_no = cols.col_no
),
names AS (
    SELECT file_id, col_no,
           CASE WHEN k = 0 THEN raw ELSE raw || '.' || CAST(k AS VARCHAR) END AS label
    FROM (SELECT *, row_number() OVER (PARTITION BY file_id, raw ORDER BY col_no) - 1 AS k FROM raw_names)
),
data_rows AS (SELECT file_id, unnest(range(2, max_row + 1)) AS sheet_row FROM dims),
scan AS (
    SELECT d.file_id, CAST(d.sheet_row - 1 AS BIGINT) AS row_no, r.value AS response,
           coalesce(r.cell_type = 'n', false) AS is_number, n.label, c.value AS cell
    FROM data_rows d
    LEFT JOIN cells r ON r.file_id = d.file_id AND r.row_no = d.sheet_row AND r.col_no = 1
    LEFT JOIN names n ON n.file_id = d.file_id AND n.col_no >= 2
    LEFT JOIN cells c ON c.file_id = d.file_id AND c.row_no = d.sheet_row AND c.col_no = n.col_no
),
checked AS (SELECT * FROM scan WHERE row_no > 1 AND response IS NOT NULL),
parsed AS (
    SELECT *, TRY_CAST(regexp_extract(trim(cell, ' '), '^([+-]?[0-9]+)(\.0*)?$', 1) AS BIGINT) AS value
    FROM checked
),
bad_rows AS (SELECT DISTINCT file_id, row_no FROM parsed WHERE cell IS NOT NULL AND value IS NULL)
