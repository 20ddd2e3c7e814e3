-- Response sheets as one row per data row and label column.
{sheet},
question AS (SELECT file_id, value AS question FROM cells WHERE row_no = 1 AND col_no = 1)
SELECT s.file_id, s.row_no, q.question, s.response, s.label, s.cell
FROM scan s LEFT JOIN question q ON q.file_id = s.file_id
