-- Every loadable record with its row key.
WITH s AS (
  SELECT load_no, file_path, line_no, CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM log_lines
)
SELECT load_no, file_path, line_no, f[1] AS row_key
FROM s
WHERE len(f) >= 7 AND f[1] <> '' AND strlen(f[1]) <= 32767
