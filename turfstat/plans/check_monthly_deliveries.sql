-- Missing monthly deliveries for January to June 2024 and the action of each job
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
), have AS (SELECT DISTINCT report, branch, period FROM c),
branches AS (SELECT DISTINCT split_part(path, '/', 2) AS branch FROM landed_files WHERE starts_with(path, 'reports/')),
expected AS (
    SELECT b.branch, r.report, p.period
    FROM branches b, (SELECT unnest(['completed_wo_by_route', 'completed_wo_totals_by_primary_employee_by_service', 'customer_growth_loss_by_program_category_by_account', 'paid_invoices_by_route']) AS report) r, (SELECT unnest([DATE '2024-01-01', DATE '2024-02-01', DATE '2024-03-01', DATE '2024-04-01', DATE '2024-05-01', DATE '2024-06-01']) AS period) p
)
SELECT e.report, e.branch, e.period, CASE WHEN e.report = 'completed_wo_by_route' THEN 'skip' ELSE 'fail' END AS action
FROM expected e LEFT JOIN have h ON e.report = h.report AND e.branch = h.branch AND e.period = h.period
WHERE h.report IS NULL
