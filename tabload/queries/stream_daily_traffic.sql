-- Totals of each subscriber and day after every load that brought new records for them.
WITH lines AS (
  SELECT load_no, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM log_lines
), records AS (
  SELECT f[1] AS t, f[2] AS u, f[6] AS up, f[7] AS down, min(load_no) AS load_no
  FROM lines WHERE len(f) >= 7
  GROUP BY f[1:7], f[1], f[2], f[6], f[7]
), days AS (
  SELECT load_no, u,
    CASE WHEN regexp_full_match(t, '[0-9]{13}') THEN DATE '1970-01-01' + CAST(floor((CAST(t AS BIGINT) + 28800000) / 86400000) AS INTEGER)
         WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]') THEN TRY_CAST(left(t, 10) AS DATE) END AS day,
    CASE WHEN regexp_full_match(up, '[0-9]{1,20}') THEN CAST(up AS DECIMAL(38, 0)) ELSE 0 END AS up,
    CASE WHEN regexp_full_match(down, '[0-9]{1,20}') THEN CAST(down AS DECIMAL(38, 0)) ELSE 0 END AS down
  FROM records
), per_load AS (
  SELECT load_no, day, u, count(*) AS n, sum(up) AS up, sum(down) AS down FROM days GROUP BY ALL
)
SELECT load_no, day, u AS "userID",
  CAST(sum(n) OVER so_far AS BIGINT) AS n_records,
  CAST(sum(up) OVER so_far AS DECIMAL(38, 0)) AS upload_total,
  CAST(sum(down) OVER so_far AS DECIMAL(38, 0)) AS download_total
FROM per_load
WINDOW so_far AS (PARTITION BY day, u ORDER BY load_no)
