-- Log lines with fewer than seven fields.
WITH s AS (
  SELECT load_no, file_path, line_no, line, CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM log_lines
)
SELECT load_no, file_path, line_no, line, CAST(len(f) AS INTEGER) AS n_fields
FROM s
WHERE len(f) < 7
