-- Per month, branch and route: billed amount against invoice amounts due and paid
WITH cand_billed_rows AS (
    SELECT path, split_part(path, '/', 2) AS branch, 'completed_wo_by_route' AS report,
           CAST(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_') + 1, 10), '%Y-%m-%d') AS DATE) AS period
    FROM landed_files
    WHERE split_part(path, '/', 1) = 'reports' AND split_part(path, '/', 3) = 'completed_wo_by_route'
      AND split_part(path, '/', 2) <> '' AND starts_with(path, 'reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_')
      AND strftime(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_') + 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_') + 1, 10) AND day(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_by_route/completed_wo_by_route_') + 1, 10), '%Y-%m-%d')) = 1
),
win_billed_rows AS (
    SELECT branch, period, max(path) AS path FROM cand_billed_rows GROUP BY branch, period
),
billed_rows AS (
    SELECT coalesce(e.routename, '0') AS routename,
           coalesce(e.technicianname, '0') AS technicianname,
           CASE WHEN e.workorders IS NULL OR isnan(e.workorders) OR isinf(e.workorders) THEN 0.0 ELSE e.workorders END AS workorders,
           CASE WHEN e.amountbilled IS NULL OR isnan(e.amountbilled) OR isinf(e.amountbilled) THEN 0.0 ELSE e.amountbilled END AS amountbilled,
           CASE WHEN e.prodvalue IS NULL OR isnan(e.prodvalue) OR isinf(e.prodvalue) THEN 0.0 ELSE e.prodvalue END AS prodvalue,
           e.source_file,
           e.row_idx,
           win_billed_rows.period AS lastupdateddate
    FROM route_completions_export e JOIN win_billed_rows ON e.source_file = win_billed_rows.path
),
cand_paid_rows AS (
    SELECT path, split_part(path, '/', 2) AS branch, 'paid_invoices_by_route' AS report,
           CAST(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/paid_invoices_by_route/paid_invoices_by_route_') + 1, 10), '%Y-%m-%d') AS DATE) AS period
    FROM landed_files
    WHERE split_part(path, '/', 1) = 'reports' AND split_part(path, '/', 3) = 'paid_invoices_by_route'
      AND split_part(path, '/', 2) <> '' AND starts_with(path, 'reports/' || split_part(path, '/', 2) || '/paid_invoices_by_route/paid_invoices_by_route_')
      AND strftime(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/paid_invoices_by_route/paid_invoices_by_route_') + 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(path, length('reports/' || split_part(path, '/', 2) || '/paid_invoices_by_route/paid_invoices_by_route_') + 1, 10) AND day(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/paid_invoices_by_route/paid_invoices_by_route_') + 1, 10), '%Y-%m-%d')) = 1
),
win_paid_rows AS (
    SELECT branch, period, max(path) AS path FROM cand_paid_rows GROUP BY branch, period
),
paid_rows AS (
    SELECT coalesce(e.routename, '0') AS routename,
           CASE WHEN e.invoicecount IS NULL OR isnan(e.invoicecount) OR isinf(e.invoicecount) THEN 0.0 ELSE e.invoicecount END AS invoicecount,
           CASE WHEN e.invoicedue IS NULL OR isnan(e.invoicedue) OR isinf(e.invoicedue) THEN 0.0 ELSE e.invoicedue END AS invoicedue,
           CASE WHEN e.paid IS NULL OR isnan(e.paid) OR isinf(e.paid) THEN 0.0 ELSE e.paid END AS paid,
           CASE WHEN e.balance IS NULL OR isnan(e.balance) OR isinf(e.balance) THEN 0.0 ELSE e.balance END AS balance,
           e.source_file,
           e.row_idx,
           win_paid_rows.period AS lastupdateddate
    FROM paid_invoices_export e JOIN win_paid_rows ON e.source_file = win_paid_rows.path
),
b AS (SELECT lastupdateddate AS period, split_part(source_file, '/', 2) AS branch, routename, sum(amountbilled) AS billed
      FROM billed_rows GROUP BY ALL),
p AS (SELECT lastupdateddate AS period, split_part(source_file, '/', 2) AS branch, routename, sum(invoicedue) AS invoicedue, sum(paid) AS paid
      FROM paid_rows GROUP BY ALL)
SELECT coalesce(b.period, p.period) AS period, coalesce(b.branch, p.branch) AS branch, coalesce(b.routename, p.routename) AS routename,
       b.billed, p.invoicedue, p.paid,
       CASE WHEN p.invoicedue IS NULL OR p.invoicedue = 0 THEN NULL ELSE p.paid / p.invoicedue END AS collection_rate
FROM b FULL OUTER JOIN p ON b.period = p.period AND b.branch = p.branch AND b.routename = p.routename
