-- The records of the delivered extract files, files that differ only in their id counting once.
-- uses: load_extract_files
WITH files AS (
    SELECT file_id, list((line_no, batch, file_name, raw_line) ORDER BY line_no) AS content FROM extract_lines GROUP BY ALL
)
SELECT * FROM load_extract_files WHERE file_id IN (SELECT min(file_id) FROM files GROUP BY content)
