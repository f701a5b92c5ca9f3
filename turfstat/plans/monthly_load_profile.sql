-- Non-missing cells per column and row count of every workbook the monthly loads read for 2024-03-01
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
)
SELECT 'completed_wo_by_route' AS report, w.path AS source_file, 'routename' AS column_name,
           CAST(count(e.routename) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c0 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN route_completions_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'completed_wo_by_route' AS report, w.path AS source_file, 'technicianname' AS column_name,
           CAST(count(e.technicianname) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c0 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN route_completions_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'completed_wo_by_route' AS report, w.path AS source_file, 'workorders' AS column_name,
           CAST(count(CASE WHEN e.workorders IS NOT NULL AND NOT isnan(e.workorders) THEN 1 END) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c0 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN route_completions_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'completed_wo_by_route' AS report, w.path AS source_file, 'amountbilled' AS column_name,
           CAST(count(CASE WHEN e.amountbilled IS NOT NULL AND NOT isnan(e.amountbilled) THEN 1 END) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c0 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN route_completions_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'completed_wo_by_route' AS report, w.path AS source_file, 'prodvalue' AS column_name,
           CAST(count(CASE WHEN e.prodvalue IS NOT NULL AND NOT isnan(e.prodvalue) THEN 1 END) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c0 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN route_completions_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'completed_wo_totals_by_primary_employee_by_service' AS report, w.path AS source_file, 'employeenumber' AS column_name,
           CAST(count(e.employeenumber) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c1 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN employee_service_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'completed_wo_totals_by_primary_employee_by_service' AS report, w.path AS source_file, 'employeename' AS column_name,
           CAST(count(e.employeename) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c1 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN employee_service_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'completed_wo_totals_by_primary_employee_by_service' AS report, w.path AS source_file, 'servicename' AS column_name,
           CAST(count(e.servicename) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c1 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN employee_service_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'completed_wo_totals_by_primary_employee_by_service' AS report, w.path AS source_file, 'completedamount' AS column_name,
           CAST(count(CASE WHEN e.completedamount IS NOT NULL AND NOT isnan(e.completedamount) THEN 1 END) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c1 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN employee_service_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'completed_wo_totals_by_primary_employee_by_service' AS report, w.path AS source_file, 'prodamount' AS column_name,
           CAST(count(CASE WHEN e.prodamount IS NOT NULL AND NOT isnan(e.prodamount) THEN 1 END) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c1 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN employee_service_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'completed_wo_totals_by_primary_employee_by_service' AS report, w.path AS source_file, 'commissionamount' AS column_name,
           CAST(count(CASE WHEN e.commissionamount IS NOT NULL AND NOT isnan(e.commissionamount) THEN 1 END) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c1 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN employee_service_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'customer_growth_loss_by_program_category_by_account' AS report, w.path AS source_file, 'programcategory' AS column_name,
           CAST(count(e.programcategory) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c2 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN customer_growth_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'customer_growth_loss_by_program_category_by_account' AS report, w.path AS source_file, 'accountnum' AS column_name,
           CAST(count(e.accountnum) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c2 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN customer_growth_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'customer_growth_loss_by_program_category_by_account' AS report, w.path AS source_file, 'accountname' AS column_name,
           CAST(count(e.accountname) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c2 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN customer_growth_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'customer_growth_loss_by_program_category_by_account' AS report, w.path AS source_file, 'prgcountstart' AS column_name,
           CAST(count(e.prgcountstart) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c2 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN customer_growth_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'customer_growth_loss_by_program_category_by_account' AS report, w.path AS source_file, 'accountcountstart' AS column_name,
           CAST(count(e.accountcountstart) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c2 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN customer_growth_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'customer_growth_loss_by_program_category_by_account' AS report, w.path AS source_file, 'annualstart' AS column_name,
           CAST(count(e.annualstart) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c2 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN customer_growth_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'customer_growth_loss_by_program_category_by_account' AS report, w.path AS source_file, 'prgcountbetween' AS column_name,
           CAST(count(e.prgcountbetween) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c2 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN customer_growth_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'customer_growth_loss_by_program_category_by_account' AS report, w.path AS source_file, 'accountbetween' AS column_name,
           CAST(count(e.accountbetween) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c2 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN customer_growth_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'customer_growth_loss_by_program_category_by_account' AS report, w.path AS source_file, 'annualbetween' AS column_name,
           CAST(count(e.annualbetween) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c2 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN customer_growth_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'customer_growth_loss_by_program_category_by_account' AS report, w.path AS source_file, 'prgcountcancelbetween' AS column_name,
           CAST(count(e.prgcountcancelbetween) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c2 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN customer_growth_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'customer_growth_loss_by_program_category_by_account' AS report, w.path AS source_file, 'accountcountcancelbetween' AS column_name,
           CAST(count(e.accountcountcancelbetween) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c2 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN customer_growth_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'customer_growth_loss_by_program_category_by_account' AS report, w.path AS source_file, 'annualcancelbetween' AS column_name,
           CAST(count(e.annualcancelbetween) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c2 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN customer_growth_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'customer_growth_loss_by_program_category_by_account' AS report, w.path AS source_file, 'prgcountend' AS column_name,
           CAST(count(e.prgcountend) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c2 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN customer_growth_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'customer_growth_loss_by_program_category_by_account' AS report, w.path AS source_file, 'accountcountend' AS column_name,
           CAST(count(e.accountcountend) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c2 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN customer_growth_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'customer_growth_loss_by_program_category_by_account' AS report, w.path AS source_file, 'annualend' AS column_name,
           CAST(count(e.annualend) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c2 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN customer_growth_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'paid_invoices_by_route' AS report, w.path AS source_file, 'routename' AS column_name,
           CAST(count(e.routename) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c3 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN paid_invoices_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'paid_invoices_by_route' AS report, w.path AS source_file, 'invoicecount' AS column_name,
           CAST(count(CASE WHEN e.invoicecount IS NOT NULL AND NOT isnan(e.invoicecount) THEN 1 END) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c3 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN paid_invoices_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'paid_invoices_by_route' AS report, w.path AS source_file, 'invoicedue' AS column_name,
           CAST(count(CASE WHEN e.invoicedue IS NOT NULL AND NOT isnan(e.invoicedue) THEN 1 END) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c3 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN paid_invoices_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'paid_invoices_by_route' AS report, w.path AS source_file, 'paid' AS column_name,
           CAST(count(CASE WHEN e.paid IS NOT NULL AND NOT isnan(e.paid) THEN 1 END) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c3 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN paid_invoices_export e ON e.source_file = w.path GROUP BY w.path
UNION ALL
SELECT 'paid_invoices_by_route' AS report, w.path AS source_file, 'balance' AS column_name,
           CAST(count(CASE WHEN e.balance IS NOT NULL AND NOT isnan(e.balance) THEN 1 END) AS BIGINT) AS non_missing, CAST(count(e.source_file) AS BIGINT) AS row_count
    FROM (SELECT max(path) AS path FROM c3 WHERE period = DATE '2024-03-01' GROUP BY branch) w LEFT JOIN paid_invoices_export e ON e.source_file = w.path GROUP BY w.path
