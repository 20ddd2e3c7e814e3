-- Every label column name over the selected uploads' response sheets.
{sheet}
SELECT label, count(DISTINCT file_id) AS n_uploads, min(file_id) AS first_file_id
FROM names WHERE col_no >= 2 GROUP BY label
