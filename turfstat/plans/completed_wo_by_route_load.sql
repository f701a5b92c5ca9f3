-- Rows the completed-work-by-route load writes for period 2024-03-01
WITH cand_loaded AS (
    SELECT path, split_part(path, '/', 2) AS branch, 'completed_wo_by_route' AS report,
           CAST(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_') + 1, 10), '%Y-%m-%d') AS DATE) AS period
    FROM landed_files
    WHERE split_part(path, '/', 1) = 'reports' AND split_part(path, '/', 3) = 'completed_wo_by_route'
      AND split_part(path, '/', 2) <> '' AND starts_with(path, 'reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_')
      AND strftime(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_') + 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_') + 1, 10) AND day(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_') + 1, 10), '%Y-%m-%d')) = 1
),
win_loaded AS (
    SELECT branch, period, max(path) AS path FROM cand_loaded WHERE period = DATE '2024-03-01' GROUP BY branch, period
),
loaded AS (
    SELECT coalesce(e.routename, '0') AS routename,
           coalesce(e.technicianname, '0') AS technicianname,
           CASE WHEN e.workorders IS NULL OR isnan(e.workorders) OR isinf(e.workorders) THEN 0.0 ELSE e.workorders END AS workorders,
           CASE WHEN e.amountbilled IS NULL OR isnan(e.amountbilled) OR isinf(e.amountbilled) THEN 0.0 ELSE e.amountbilled END AS amountbilled,
           CASE WHEN e.prodvalue IS NULL OR isnan(e.prodvalue) OR isinf(e.prodvalue) THEN 0.0 ELSE e.prodvalue END AS prodvalue,
           e.source_file,
           e.row_idx,
           win_loaded.period AS lastupdateddate
    FROM route_completions_export e JOIN win_loaded ON e.source_file = win_loaded.path
)
SELECT * FROM loaded
