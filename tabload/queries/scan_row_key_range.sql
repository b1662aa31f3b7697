-- Stored rows within each requested key range.
WITH loaded AS (
  SELECT row_key,
         struct_extract(colfamily, 'userID') AS userID, struct_extract(colfamily, 'serverIP') AS serverIP,
         struct_extract(colfamily, 'hostName') AS hostName, struct_extract(colfamily, 'spName') AS spName,
         struct_extract(colfamily, 'uploadTraffic') AS uploadTraffic,
         struct_extract(colfamily, 'downloadTraffic') AS downloadTraffic,
         struct_extract(tags, 'label') AS tags_label, struct_extract(tags, 'source') AS tags_source
  FROM keyed_rows
)
SELECT r.range_id, loaded.*
FROM loaded JOIN scan_ranges r
  ON CASE WHEN r.start_key IS NOT NULL AND r.stop_key IS NOT NULL AND r.start_key = r.stop_key
          THEN loaded.row_key = r.start_key
          ELSE (r.start_key IS NULL OR loaded.row_key >= r.start_key)
               AND (r.stop_key IS NULL OR loaded.row_key < r.stop_key) END
