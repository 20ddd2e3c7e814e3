-- Current version of every upload path whose name contains 'Final', lock files excluded.
SELECT file_id, folder, file_name, uploaded_at, CAST(len(sheet_names) AS INTEGER) AS n_sheets
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY folder, file_name ORDER BY uploaded_at DESC, file_id DESC) AS rn
    FROM survey_files
    WHERE strpos(file_name, 'Final') > 0 AND NOT starts_with(file_name, '~$')
)
WHERE rn = 1
