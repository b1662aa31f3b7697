-- Row keys claimed by two or more valid records, with the record a load keeps.
WITH s AS (
  SELECT load_no, file_path, line_no, CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM log_lines
), r AS (
  SELECT load_no, file_path, line_no, f[1] AS k, f[2] AS c1, f[3] AS c2, f[4] AS c3,
         f[5] AS c4, f[6] AS c5, f[7] AS c6
  FROM s
  WHERE len(f) >= 7 AND f[1] <> '' AND strlen(f[1]) <= 32767
), agg AS (
  SELECT k, count(*) AS n_records, count(DISTINCT row(c1, c2, c3, c4, c5, c6)) AS n_distinct
  FROM r GROUP BY k HAVING count(*) >= 2
), win AS (
  SELECT k, file_path, line_no FROM r
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY load_no DESC, file_path DESC, line_no DESC) = 1
)
SELECT agg.k AS row_key, n_records, n_distinct, win.file_path AS winner_file_path, win.line_no AS winner_line_no
FROM agg JOIN win ON agg.k = win.k
