-- One row per tab-separated field of every log line, trailing empty fields dropped.
WITH s AS (
  SELECT file_path, line_no, CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM log_lines
)
SELECT file_path, line_no, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS pos, unnest(f) AS field
FROM s
