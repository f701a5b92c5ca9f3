-- Rows the employee service totals load writes for period 2024-03-01
WITH cand_loaded AS (
    SELECT path, split_part(path, '/', 2) AS branch, 'completed_wo_totals_by_primary_employee_by_service' AS report,
           CAST(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_totals_by_primary_employee_by_service/completed_wo_totals_by_primary_employee_by_service_') + 1, 10), '%Y-%m-%d') AS DATE) AS period
    FROM landed_files
    WHERE split_part(path, '/', 1) = 'reports' AND split_part(path, '/', 3) = 'completed_wo_totals_by_primary_employee_by_service'
      AND split_part(path, '/', 2) <> '' AND starts_with(path, 'reports/' || split_part(path, '/', 2) || '/completed_wo_totals_by_primary_employee_by_service/completed_wo_totals_by_primary_employee_by_service_')
      AND strftime(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_totals_by_primary_employee_by_service/completed_wo_totals_by_primary_employee_by_service_') + 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_totals_by_primary_employee_by_service/completed_wo_totals_by_primary_employee_by_service_') + 1, 10) AND day(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_totals_by_primary_employee_by_service/completed_wo_totals_by_primary_employee_by_service_') + 1, 10), '%Y-%m-%d')) = 1
),
win_loaded AS (
    SELECT branch, period, max(path) AS path FROM cand_loaded WHERE period = DATE '2024-03-01' GROUP BY branch, period
),
loaded AS (
    SELECT coalesce(e.employeenumber, 0) AS employeenumber,
           coalesce(e.employeename, '0') AS employeename,
           coalesce(e.servicename, '0') AS servicename,
           CASE WHEN e.completedamount IS NULL OR isnan(e.completedamount) OR isinf(e.completedamount) THEN 0.0 ELSE e.completedamount END AS completedamount,
           CASE WHEN e.prodamount IS NULL OR isnan(e.prodamount) OR isinf(e.prodamount) THEN 0.0 ELSE e.prodamount END AS prodamount,
           CASE WHEN e.commissionamount IS NULL OR isnan(e.commissionamount) OR isinf(e.commissionamount) THEN 0.0 ELSE e.commissionamount END AS commissionamount,
           e.source_file,
           e.row_idx,
           win_loaded.period AS lastupdateddate
    FROM employee_service_export e JOIN win_loaded ON e.source_file = win_loaded.path
)
SELECT * FROM loaded
