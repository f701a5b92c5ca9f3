-- Weekly route exports (by the month of their Sunday) against the monthly route export
WITH cand_loaded AS (
    SELECT path, split_part(path, '/', 2) AS branch, 'completed_wo_by_route' AS report,
           CAST(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_') + 1, 10), '%Y-%m-%d') AS DATE) AS period
    FROM landed_files
    WHERE split_part(path, '/', 1) = 'reports' AND split_part(path, '/', 3) = 'completed_wo_by_route'
      AND split_part(path, '/', 2) <> '' AND starts_with(path, 'reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_')
      AND strftime(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_') + 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_') + 1, 10) AND day(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_') + 1, 10), '%Y-%m-%d')) = 1
),
win_loaded AS (
    SELECT branch, period, max(path) AS path FROM cand_loaded GROUP BY branch, period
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
),
cand_weekly AS (
    SELECT path, split_part(path, '/', 2) AS branch, 'completed_wo_by_route' AS report,
           CAST(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_') + 1, 10), '%Y-%m-%d') AS DATE) AS period
    FROM landed_files
    WHERE split_part(path, '/', 1) = 'reports' AND split_part(path, '/', 3) = 'completed_wo_by_route'
      AND split_part(path, '/', 2) <> '' AND starts_with(path, 'reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_')
      AND strftime(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_') + 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_') + 1, 10) AND dayofweek(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_') + 1, 10), '%Y-%m-%d')) = 0
),
win_weekly AS (
    SELECT branch, period, max(path) AS path FROM cand_weekly GROUP BY branch, period
),
weekly_rows AS (
    SELECT coalesce(e.routename, '0') AS routename,
           coalesce(e.technicianname, '0') AS technicianname,
           CASE WHEN e.workorders IS NULL OR isnan(e.workorders) OR isinf(e.workorders) THEN 0.0 ELSE e.workorders END AS workorders,
           CASE WHEN e.amountbilled IS NULL OR isnan(e.amountbilled) OR isinf(e.amountbilled) THEN 0.0 ELSE e.amountbilled END AS amountbilled,
           CASE WHEN e.prodvalue IS NULL OR isnan(e.prodvalue) OR isinf(e.prodvalue) THEN 0.0 ELSE e.prodvalue END AS prodvalue,
           e.source_file,
           e.row_idx,
           win_weekly.period AS week
    FROM route_completions_export e JOIN win_weekly ON e.source_file = win_weekly.path
),
w AS (
    SELECT CAST(date_trunc('month', week) AS DATE) AS period, split_part(source_file, '/', 2) AS branch, routename,
           sum(amountbilled) AS weekly_billed, CAST(count(DISTINCT week) AS BIGINT) AS weeks
    FROM weekly_rows GROUP BY ALL
), m AS (
    SELECT lastupdateddate AS period, split_part(source_file, '/', 2) AS branch, routename, sum(amountbilled) AS monthly_billed
    FROM loaded GROUP BY ALL
)
SELECT coalesce(w.period, m.period) AS period, coalesce(w.branch, m.branch) AS branch,
       coalesce(w.routename, m.routename) AS routename, coalesce(w.weeks, 0) AS weeks,
       w.weekly_billed, m.monthly_billed, w.weekly_billed - m.monthly_billed AS difference
FROM w FULL OUTER JOIN m ON w.period = m.period AND w.branch = m.branch AND w.routename = m.routename
