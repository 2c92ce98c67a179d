-- The records of the delivered files, numbered so that they can stand in for the extracts.
-- uses: load_extract_files
SELECT row_number() OVER (ORDER BY file_id, line_no) AS record_id, * FROM load_extract_files
