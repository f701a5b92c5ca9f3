-- Rows the customer growth and loss load writes for period 2024-03-01 (rejected files left out)
WITH cand_loaded AS (
    SELECT path, split_part(path, '/', 2) AS branch, 'customer_growth_loss_by_program_category_by_account' AS report,
           CAST(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/customer_growth_loss_by_program_category_by_account/customer_growth_loss_by_program_category_by_account_') + 1, 10), '%Y-%m-%d') AS DATE) AS period
    FROM landed_files
    WHERE split_part(path, '/', 1) = 'reports' AND split_part(path, '/', 3) = 'customer_growth_loss_by_program_category_by_account'
      AND split_part(path, '/', 2) <> '' AND starts_with(path, 'reports/' || split_part(path, '/', 2) || '/customer_growth_loss_by_program_category_by_account/customer_growth_loss_by_program_category_by_account_')
      AND strftime(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/customer_growth_loss_by_program_category_by_account/customer_growth_loss_by_program_category_by_account_') + 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(path, length('reports/' || split_part(path, '/', 2) || '/customer_growth_loss_by_program_category_by_account/customer_growth_loss_by_program_category_by_account_') + 1, 10) AND day(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/customer_growth_loss_by_program_category_by_account/customer_growth_loss_by_program_category_by_account_') + 1, 10), '%Y-%m-%d')) = 1
),
win_loaded AS (
    SELECT branch, period, max(path) AS path FROM cand_loaded WHERE period = DATE '2024-03-01' GROUP BY branch, period
),
rej_loaded AS (
    SELECT DISTINCT e.source_file FROM customer_growth_export e JOIN win_loaded ON e.source_file = win_loaded.path WHERE (e.prgcountstart IS NOT NULL AND NOT regexp_full_match(trim(e.prgcountstart), '[+-]?[0-9]+(\.[0-9]+)?')) OR (e.accountcountstart IS NOT NULL AND NOT regexp_full_match(trim(e.accountcountstart), '[+-]?[0-9]+(\.[0-9]+)?')) OR (e.annualstart IS NOT NULL AND NOT regexp_full_match(trim(e.annualstart), '[+-]?[0-9]+(\.[0-9]+)?')) OR (e.prgcountbetween IS NOT NULL AND NOT regexp_full_match(trim(e.prgcountbetween), '[+-]?[0-9]+(\.[0-9]+)?')) OR (e.accountbetween IS NOT NULL AND NOT regexp_full_match(trim(e.accountbetween), '[+-]?[0-9]+(\.[0-9]+)?')) OR (e.annualbetween IS NOT NULL AND NOT regexp_full_match(trim(e.annualbetween), '[+-]?[0-9]+(\.[0-9]+)?')) OR (e.prgcountcancelbetween IS NOT NULL AND NOT regexp_full_match(trim(e.prgcountcancelbetween), '[+-]?[0-9]+(\.[0-9]+)?')) OR (e.accountcountcancelbetween IS NOT NULL AND NOT regexp_full_match(trim(e.accountcountcancelbetween), '[+-]?[0-9]+(\.[0-9]+)?')) OR (e.annualcancelbetween IS NOT NULL AND NOT regexp_full_match(trim(e.annualcancelbetween), '[+-]?[0-9]+(\.[0-9]+)?')) OR (e.prgcountend IS NOT NULL AND NOT regexp_full_match(trim(e.prgcountend), '[+-]?[0-9]+(\.[0-9]+)?')) OR (e.accountcountend IS NOT NULL AND NOT regexp_full_match(trim(e.accountcountend), '[+-]?[0-9]+(\.[0-9]+)?')) OR (e.annualend IS NOT NULL AND NOT regexp_full_match(trim(e.annualend), '[+-]?[0-9]+(\.[0-9]+)?'))
),
loaded AS (
    SELECT coalesce(e.programcategory, '0') AS programcategory,
           coalesce(e.accountnum, 0) AS accountnum,
           coalesce(e.accountname, '0') AS accountname,
           CASE WHEN e.prgcountstart IS NULL THEN 0.0 ELSE TRY_CAST(trim(e.prgcountstart) AS DOUBLE) END AS prgcountstart,
           CASE WHEN e.accountcountstart IS NULL THEN 0.0 ELSE TRY_CAST(trim(e.accountcountstart) AS DOUBLE) END AS accountcountstart,
           CASE WHEN e.annualstart IS NULL THEN 0.0 ELSE TRY_CAST(trim(e.annualstart) AS DOUBLE) END AS annualstart,
           CASE WHEN e.prgcountbetween IS NULL THEN 0.0 ELSE TRY_CAST(trim(e.prgcountbetween) AS DOUBLE) END AS prgcountbetween,
           CASE WHEN e.accountbetween IS NULL THEN 0.0 ELSE TRY_CAST(trim(e.accountbetween) AS DOUBLE) END AS accountbetween,
           CASE WHEN e.annualbetween IS NULL THEN 0.0 ELSE TRY_CAST(trim(e.annualbetween) AS DOUBLE) END AS annualbetween,
           CASE WHEN e.prgcountcancelbetween IS NULL THEN 0.0 ELSE TRY_CAST(trim(e.prgcountcancelbetween) AS DOUBLE) END AS prgcountcancelbetween,
           CASE WHEN e.accountcountcancelbetween IS NULL THEN 0.0 ELSE TRY_CAST(trim(e.accountcountcancelbetween) AS DOUBLE) END AS accountcountcancelbetween,
           CASE WHEN e.annualcancelbetween IS NULL THEN 0.0 ELSE TRY_CAST(trim(e.annualcancelbetween) AS DOUBLE) END AS annualcancelbetween,
           CASE WHEN e.prgcountend IS NULL THEN 0.0 ELSE TRY_CAST(trim(e.prgcountend) AS DOUBLE) END AS prgcountend,
           CASE WHEN e.accountcountend IS NULL THEN 0.0 ELSE TRY_CAST(trim(e.accountcountend) AS DOUBLE) END AS accountcountend,
           CASE WHEN e.annualend IS NULL THEN 0.0 ELSE TRY_CAST(trim(e.annualend) AS DOUBLE) END AS annualend,
           e.source_file,
           e.row_idx,
           win_loaded.period AS lastupdateddate
    FROM customer_growth_export e JOIN win_loaded ON e.source_file = win_loaded.path WHERE e.source_file NOT IN (SELECT source_file FROM rej_loaded)
)
SELECT * FROM loaded
