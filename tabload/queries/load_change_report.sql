-- Per load: status, line counts, and keys added, changed or rewritten unchanged.
WITH s AS (
  SELECT load_no, file_path, line_no, CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM log_lines
), st AS (
  SELECT load_no, count(*) AS n_lines,
         CAST(sum(CASE WHEN len(f) < 7 OR f[1] = '' OR strlen(f[1]) > 32767 THEN 1 ELSE 0 END) AS BIGINT) AS n_bad
  FROM s GROUP BY load_no
), w AS (
  SELECT f[1] AS row_key, s.load_no, f[2] AS c1, f[3] AS c2, f[4] AS c3, f[5] AS c4, f[6] AS c5, f[7] AS c6
  FROM s JOIN st USING (load_no)
  WHERE st.n_bad = 0
  QUALIFY row_number() OVER (PARTITION BY f[1], s.load_no ORDER BY file_path DESC, line_no DESC) = 1
), p AS (
  SELECT w.*,
         lag(c1) OVER k AS p1, lag(c2) OVER k AS p2, lag(c3) OVER k AS p3,
         lag(c4) OVER k AS p4, lag(c5) OVER k AS p5, lag(c6) OVER k AS p6,
         row_number() OVER k AS rn
  FROM w WINDOW k AS (PARTITION BY row_key ORDER BY load_no)
), j AS (
  SELECT p.*, kr.row_key IS NOT NULL AS had_row,
         struct_extract(kr.colfamily, 'userID') AS s1, struct_extract(kr.colfamily, 'serverIP') AS s2,
         struct_extract(kr.colfamily, 'hostName') AS s3, struct_extract(kr.colfamily, 'spName') AS s4,
         struct_extract(kr.colfamily, 'uploadTraffic') AS s5, struct_extract(kr.colfamily, 'downloadTraffic') AS s6
  FROM p LEFT JOIN keyed_rows kr ON p.row_key = kr.row_key
), c AS (
  SELECT load_no,
         CASE WHEN rn = 1 THEN had_row ELSE true END AS existed,
         CASE WHEN rn = 1 THEN c1 IS NOT DISTINCT FROM s1 AND c2 IS NOT DISTINCT FROM s2 AND c3 IS NOT DISTINCT FROM s3
                           AND c4 IS NOT DISTINCT FROM s4 AND c5 IS NOT DISTINCT FROM s5 AND c6 IS NOT DISTINCT FROM s6
              ELSE c1 IS NOT DISTINCT FROM p1 AND c2 IS NOT DISTINCT FROM p2 AND c3 IS NOT DISTINCT FROM p3
                   AND c4 IS NOT DISTINCT FROM p4 AND c5 IS NOT DISTINCT FROM p5 AND c6 IS NOT DISTINCT FROM p6
         END AS same
  FROM j
), per_load AS (
  SELECT load_no, count(*) AS n_keys,
         sum(CASE WHEN NOT existed THEN 1 ELSE 0 END) AS n_new,
         sum(CASE WHEN existed AND NOT same THEN 1 ELSE 0 END) AS n_changed,
         sum(CASE WHEN existed AND same THEN 1 ELSE 0 END) AS n_same
  FROM c GROUP BY load_no
)
SELECT CAST(st.load_no AS INTEGER) AS load_no,
       CASE WHEN st.n_bad = 0 THEN 'loaded' ELSE 'failed' END AS status,
       st.n_lines, st.n_bad AS n_bad_lines,
       CAST(coalesce(n_keys, 0) AS BIGINT) AS n_keys, CAST(coalesce(n_new, 0) AS BIGINT) AS n_new,
       CAST(coalesce(n_changed, 0) AS BIGINT) AS n_changed, CAST(coalesce(n_same, 0) AS BIGINT) AS n_same
FROM st LEFT JOIN per_load USING (load_no)
