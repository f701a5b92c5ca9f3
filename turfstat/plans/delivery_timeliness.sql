-- Per delivered workbook: the scheduled run that should load it and whether it landed in time
WITH c0 AS (
    SELECT path, split_part(path, '/', 2) AS branch, 'completed_wo_by_route' AS report,
           CAST(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_') + 1, 10), '%Y-%m-%d') AS DATE) AS period
    FROM landed_files
    WHERE split_part(path, '/', 1) = 'reports' AND split_part(path, '/', 3) = 'completed_wo_by_route'
      AND split_part(path, '/', 2) <> '' AND starts_with(path, 'reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_')
      AND strftime(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_') + 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_') + 1, 10) AND day(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_') + 1, 10), '%Y-%m-%d')) = 1
),
c1 AS (
    SELECT path, split_part(path, '/', 2) AS branch, 'completed_wo_totals_by_primary_employee_by_service' AS report,
           CAST(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_totals_by_primary_employee_by_service/completed_wo_totals_by_primary_employee_by_service_') + 1, 10), '%Y-%m-%d') AS DATE) AS period
    FROM landed_files
    WHERE split_part(path, '/', 1) = 'reports' AND split_part(path, '/', 3) = 'completed_wo_totals_by_primary_employee_by_service'
      AND split_part(path, '/', 2) <> '' AND starts_with(path, 'reports/' || split_part(path, '/', 2) || '/completed_wo_totals_by_primary_employee_by_service/completed_wo_totals_by_primary_employee_by_service_')
      AND strftime(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_totals_by_primary_employee_by_service/completed_wo_totals_by_primary_employee_by_service_') + 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_totals_by_primary_employee_by_service/completed_wo_totals_by_primary_employee_by_service_') + 1, 10) AND day(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_totals_by_primary_employee_by_service/completed_wo_totals_by_primary_employee_by_service_') + 1, 10), '%Y-%m-%d')) = 1
),
c2 AS (
    SELECT path, split_part(path, '/', 2) AS branch, 'customer_growth_loss_by_program_category_by_account' AS report,
           CAST(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/customer_growth_loss_by_program_category_by_account/customer_growth_loss_by_program_category_by_account_') + 1, 10), '%Y-%m-%d') AS DATE) AS period
    FROM landed_files
    WHERE split_part(path, '/', 1) = 'reports' AND split_part(path, '/', 3) = 'customer_growth_loss_by_program_category_by_account'
      AND split_part(path, '/', 2) <> '' AND starts_with(path, 'reports/' || split_part(path, '/', 2) || '/customer_growth_loss_by_program_category_by_account/customer_growth_loss_by_program_category_by_account_')
      AND strftime(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/customer_growth_loss_by_program_category_by_account/customer_growth_loss_by_program_category_by_account_') + 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(path, length('reports/' || split_part(path, '/', 2) || '/customer_growth_loss_by_program_category_by_account/customer_growth_loss_by_program_category_by_account_') + 1, 10) AND day(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/customer_growth_loss_by_program_category_by_account/customer_growth_loss_by_program_category_by_account_') + 1, 10), '%Y-%m-%d')) = 1
),
c3 AS (
    SELECT path, split_part(path, '/', 2) AS branch, 'paid_invoices_by_route' AS report,
           CAST(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/paid_invoices_by_route/paid_invoices_by_route_') + 1, 10), '%Y-%m-%d') AS DATE) AS period
    FROM landed_files
    WHERE split_part(path, '/', 1) = 'reports' AND split_part(path, '/', 3) = 'paid_invoices_by_route'
      AND split_part(path, '/', 2) <> '' AND starts_with(path, 'reports/' || split_part(path, '/', 2) || '/paid_invoices_by_route/paid_invoices_by_route_')
      AND strftime(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/paid_invoices_by_route/paid_invoices_by_route_') + 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(path, length('reports/' || split_part(path, '/', 2) || '/paid_invoices_by_route/paid_invoices_by_route_') + 1, 10) AND day(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/paid_invoices_by_route/paid_invoices_by_route_') + 1, 10), '%Y-%m-%d')) = 1
),
c AS (
    SELECT * FROM c0
    UNION ALL SELECT * FROM c1
    UNION ALL SELECT * FROM c2
    UNION ALL SELECT * FROM c3
),
routed AS (
WITH m AS (
    SELECT path,
           regexp_extract(path, '^fieldops/([^/]+)/stwtfin/', 1) AS branch,
           regexp_extract(path, '/stwtfin/(complete_work_order|material_report|work_hours)_', 1) AS kind,
           regexp_extract(path, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx$', 1) AS d
    FROM landed_files
    WHERE regexp_full_match(path, 'fieldops/[^/]+/stwtfin/(complete_work_order|material_report|work_hours)_[0-9]{4}-[0-9]{2}-[0-9]{2}\.xlsx')
)
SELECT path, branch, kind, CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS week_start,
       CAST(try_strptime(d, '%Y-%m-%d') AS DATE) + 6 AS week_end
FROM m
WHERE try_strptime(d, '%Y-%m-%d') IS NOT NULL
  AND strftime(try_strptime(d, '%Y-%m-%d'), '%Y-%m-%d') = d
), files AS (
    SELECT r.path, r.branch, r.kind, r.week_start AS period, l.modified_at, r.week_start + 10 AS run_day
    FROM routed r JOIN landed_files l ON r.path = l.path
    UNION ALL
    SELECT c.path, c.branch, c.report, c.period, l.modified_at, CAST(c.period + INTERVAL 1 MONTH + INTERVAL 1 DAY AS DATE)
    FROM c JOIN landed_files l ON c.path = l.path
)
SELECT path, branch, kind, period, modified_at AS landed_at, CAST(run_day AS TIMESTAMP) + INTERVAL 6 HOUR AS due_at,
       modified_at > CAST(run_day AS TIMESTAMP) + INTERVAL 6 HOUR AS late,
       CASE WHEN modified_at > CAST(run_day AS TIMESTAMP) + INTERVAL 6 HOUR
            THEN epoch(modified_at - (CAST(run_day AS TIMESTAMP) + INTERVAL 6 HOUR)) / 3600.0 END AS hours_late
FROM files
