-- Work billed, commission, customer growth and invoices side by side, per month and branch
WITH files AS (
    SELECT path, split_part(path, '/', 2) AS branch, split_part(path, '/', 3) AS report,
           try_cast(substr(split_part(path, '/', 4), length(split_part(path, '/', 3)) + 2, 10) AS DATE) AS period
    FROM landed_files
    WHERE starts_with(path, 'reports/') AND starts_with(split_part(path, '/', 4), split_part(path, '/', 3) || '_')
), won AS (
    SELECT branch, report, period, max(path) AS path FROM files WHERE day(period) = 1 GROUP BY ALL
), route AS (
    SELECT period, branch, sum(CASE WHEN isfinite(amountbilled) THEN amountbilled ELSE 0 END) AS billed
    FROM route_completions_export JOIN won ON source_file = path AND report = 'completed_wo_by_route' GROUP BY ALL
), employee AS (
    SELECT period, branch, sum(CASE WHEN isfinite(commissionamount) THEN commissionamount ELSE 0 END) AS commission
    FROM employee_service_export
    JOIN won ON source_file = path AND report = 'completed_wo_totals_by_primary_employee_by_service' GROUP BY ALL
), cells AS (
    SELECT source_file, row_idx, unnest([prgcountstart, accountcountstart, annualstart, prgcountbetween, accountbetween, annualbetween,
        prgcountcancelbetween, accountcountcancelbetween, annualcancelbetween, prgcountend, accountcountend, annualend]) AS cell
    FROM customer_growth_export
), growth AS (
    SELECT period, branch, sum(coalesce(try_cast(trim(accountcountstart) AS DOUBLE), 0)) AS accounts_start,
           sum(coalesce(try_cast(trim(accountcountend) AS DOUBLE), 0)) AS accounts_end,
           sum(coalesce(try_cast(trim(annualstart) AS DOUBLE), 0)) AS annual_start,
           sum(coalesce(try_cast(trim(annualend) AS DOUBLE), 0)) AS annual_end
    FROM customer_growth_export
    JOIN won ON source_file = path AND report = 'customer_growth_loss_by_program_category_by_account'
    WHERE source_file NOT IN (SELECT source_file FROM cells
                              WHERE cell IS NOT NULL AND NOT regexp_full_match(trim(cell), '[+-]?[0-9]+(\.[0-9]+)?'))
    GROUP BY ALL
), invoices AS (
    SELECT period, branch, sum(CASE WHEN isfinite(invoicedue) THEN invoicedue ELSE 0 END) AS invoicedue,
           sum(CASE WHEN isfinite(paid) THEN paid ELSE 0 END) AS paid, sum(CASE WHEN isfinite(balance) THEN balance ELSE 0 END) AS balance
    FROM paid_invoices_export JOIN won ON source_file = path AND report = 'paid_invoices_by_route' GROUP BY ALL
)
SELECT period, branch, billed, commission, accounts_start, accounts_end, annual_start, annual_end, invoicedue, paid, balance,
       list_filter([CASE WHEN billed IS NULL THEN 'completed_wo_by_route' END,
                    CASE WHEN commission IS NULL THEN 'completed_wo_totals_by_primary_employee_by_service' END,
                    CASE WHEN accounts_start IS NULL THEN 'customer_growth_loss_by_program_category_by_account' END,
                    CASE WHEN paid IS NULL THEN 'paid_invoices_by_route' END], lambda x: x IS NOT NULL) AS missing_reports
FROM route FULL JOIN employee USING (period, branch) FULL JOIN growth USING (period, branch) FULL JOIN invoices USING (period, branch)
