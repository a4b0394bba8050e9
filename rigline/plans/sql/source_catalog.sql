WITH current_deliveries AS (
    SELECT file_path, file_id, octet_length(content) AS size_bytes,
        count(*) OVER (PARTITION BY file_path) AS deliveries, string_split(file_path, '/') AS parts
    FROM inbox_files
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY delivered_at DESC, file_id DESC) = 1
), placed AS (
    SELECT *, CASE WHEN len(parts) = 4 AND parts[1] = 'data' AND NOT list_contains(parts, '')
                   THEN parts END AS segments
    FROM current_deliveries
)
SELECT file_path, file_id, segments[2] AS machine, segments[3] AS folder, segments[4] AS src_file,
    CASE WHEN contains(lower(folder), 'datarecorder') THEN 'recorder'
         WHEN contains(lower(folder), 'protocoll_series') THEN 'protocol'
         WHEN contains(lower(folder), 'lascar_protocoll') THEN 'windows'
         WHEN contains(lower(folder), 'lascar') THEN 'logger'
         WHEN folder = 'protocoll_dryness' THEN 'lab'
         WHEN folder = 'IR_temp' THEN 'infrared' END AS role,
    role IS NOT NULL AND src_file LIKE '%.csv' AS used, size_bytes, deliveries
FROM placed
