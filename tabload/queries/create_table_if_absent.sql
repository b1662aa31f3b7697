-- The existing table is reported with its rows; the fresh one is created empty.
SELECT 'keyed_rows' AS table_name, false AS created, count(*) AS n_rows FROM keyed_rows
UNION ALL
SELECT 'traffic_new', true, CAST(0 AS BIGINT)
