-- Response rows with whole-number label values; rows with an unreadable label cell are left out.
{sheet}
SELECT p.file_id, p.row_no, p.response, p.label, p.value
FROM parsed p ANTI JOIN bad_rows b ON p.file_id = b.file_id AND p.row_no = b.row_no
WHERE p.label IS NOT NULL
