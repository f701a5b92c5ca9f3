-- Loaded invoice rows whose balance differs from amount due minus amount paid
WITH cand_loaded AS (
    SELECT path, split_part(path, '/', 2) AS branch, 'paid_invoices_by_route' AS report,
           CAST(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/paid_invoices_by_route/paid_invoices_by_route_') + 1, 10), '%Y-%m-%d') AS DATE) AS period
    FROM landed_files
    WHERE split_part(path, '/', 1) = 'reports' AND split_part(path, '/', 3) = 'paid_invoices_by_route'
      AND split_part(path, '/', 2) <> '' AND starts_with(path, 'reports/' || split_part(path, '/', 2) || '/paid_invoices_by_route/paid_invoices_by_route_')
      AND strftime(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/paid_invoices_by_route/paid_invoices_by_route_') + 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(path, length('reports/' || split_part(path, '/', 2) || '/paid_invoices_by_route/paid_invoices_by_route_') + 1, 10) AND day(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/paid_invoices_by_route/paid_invoices_by_route_') + 1, 10), '%Y-%m-%d')) = 1
),
win_loaded AS (
    SELECT branch, period, max(path) AS path FROM cand_loaded GROUP BY branch, period
),
loaded AS (
    SELECT coalesce(e.routename, '0') AS routename,
           CASE WHEN e.invoicecount IS NULL OR isnan(e.invoicecount) OR isinf(e.invoicecount) THEN 0.0 ELSE e.invoicecount END AS invoicecount,
           CASE WHEN e.invoicedue IS NULL OR isnan(e.invoicedue) OR isinf(e.invoicedue) THEN 0.0 ELSE e.invoicedue END AS invoicedue,
           CASE WHEN e.paid IS NULL OR isnan(e.paid) OR isinf(e.paid) THEN 0.0 ELSE e.paid END AS paid,
           CASE WHEN e.balance IS NULL OR isnan(e.balance) OR isinf(e.balance) THEN 0.0 ELSE e.balance END AS balance,
           e.source_file,
           e.row_idx,
           win_loaded.period AS lastupdateddate
    FROM paid_invoices_export e JOIN win_loaded ON e.source_file = win_loaded.path
)
SELECT source_file, row_idx, lastupdateddate AS period, routename, invoicedue, paid, balance, invoicedue - paid AS expected
FROM loaded WHERE abs(balance - (invoicedue - paid)) > 0.005
