-- Customer growth and loss measure cells that reject their workbook, every period
WITH cand_loaded AS (
    SELECT path, split_part(path, '/', 2) AS branch, 'customer_growth_loss_by_program_category_by_account' AS report,
           CAST(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/customer_growth_loss_by_program_category_by_account/customer_growth_loss_by_program_category_by_account_') + 1, 10), '%Y-%m-%d') AS DATE) AS period
    FROM landed_files
    WHERE split_part(path, '/', 1) = 'reports' AND split_part(path, '/', 3) = 'customer_growth_loss_by_program_category_by_account'
      AND split_part(path, '/', 2) <> '' AND starts_with(path, 'reports/' || split_part(path, '/', 2) || '/customer_growth_loss_by_program_category_by_account/customer_growth_loss_by_program_category_by_account_')
      AND strftime(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/customer_growth_loss_by_program_category_by_account/customer_growth_loss_by_program_category_by_account_') + 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(path, length('reports/' || split_part(path, '/', 2) || '/customer_growth_loss_by_program_category_by_account/customer_growth_loss_by_program_category_by_account_') + 1, 10) AND day(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/customer_growth_loss_by_program_category_by_account/customer_growth_loss_by_program_category_by_account_') + 1, 10), '%Y-%m-%d')) = 1
),
win_loaded AS (
    SELECT branch, period, max(path) AS path FROM cand_loaded GROUP BY branch, period
)
SELECT e.source_file, e.row_idx, 'prgcountstart' AS column_name, CAST(e.prgcountstart AS VARCHAR) AS value,
       'measure text is not a plain decimal number' AS reason
FROM customer_growth_export e JOIN win_loaded ON e.source_file = win_loaded.path WHERE e.prgcountstart IS NOT NULL AND NOT regexp_full_match(trim(e.prgcountstart), '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL
SELECT e.source_file, e.row_idx, 'accountcountstart' AS column_name, CAST(e.accountcountstart AS VARCHAR) AS value,
       'measure text is not a plain decimal number' AS reason
FROM customer_growth_export e JOIN win_loaded ON e.source_file = win_loaded.path WHERE e.accountcountstart IS NOT NULL AND NOT regexp_full_match(trim(e.accountcountstart), '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL
SELECT e.source_file, e.row_idx, 'annualstart' AS column_name, CAST(e.annualstart AS VARCHAR) AS value,
       'measure text is not a plain decimal number' AS reason
FROM customer_growth_export e JOIN win_loaded ON e.source_file = win_loaded.path WHERE e.annualstart IS NOT NULL AND NOT regexp_full_match(trim(e.annualstart), '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL
SELECT e.source_file, e.row_idx, 'prgcountbetween' AS column_name, CAST(e.prgcountbetween AS VARCHAR) AS value,
       'measure text is not a plain decimal number' AS reason
FROM customer_growth_export e JOIN win_loaded ON e.source_file = win_loaded.path WHERE e.prgcountbetween IS NOT NULL AND NOT regexp_full_match(trim(e.prgcountbetween), '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL
SELECT e.source_file, e.row_idx, 'accountbetween' AS column_name, CAST(e.accountbetween AS VARCHAR) AS value,
       'measure text is not a plain decimal number' AS reason
FROM customer_growth_export e JOIN win_loaded ON e.source_file = win_loaded.path WHERE e.accountbetween IS NOT NULL AND NOT regexp_full_match(trim(e.accountbetween), '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL
SELECT e.source_file, e.row_idx, 'annualbetween' AS column_name, CAST(e.annualbetween AS VARCHAR) AS value,
       'measure text is not a plain decimal number' AS reason
FROM customer_growth_export e JOIN win_loaded ON e.source_file = win_loaded.path WHERE e.annualbetween IS NOT NULL AND NOT regexp_full_match(trim(e.annualbetween), '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL
SELECT e.source_file, e.row_idx, 'prgcountcancelbetween' AS column_name, CAST(e.prgcountcancelbetween AS VARCHAR) AS value,
       'measure text is not a plain decimal number' AS reason
FROM customer_growth_export e JOIN win_loaded ON e.source_file = win_loaded.path WHERE e.prgcountcancelbetween IS NOT NULL AND NOT regexp_full_match(trim(e.prgcountcancelbetween), '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL
SELECT e.source_file, e.row_idx, 'accountcountcancelbetween' AS column_name, CAST(e.accountcountcancelbetween AS VARCHAR) AS value,
       'measure text is not a plain decimal number' AS reason
FROM customer_growth_export e JOIN win_loaded ON e.source_file = win_loaded.path WHERE e.accountcountcancelbetween IS NOT NULL AND NOT regexp_full_match(trim(e.accountcountcancelbetween), '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL
SELECT e.source_file, e.row_idx, 'annualcancelbetween' AS column_name, CAST(e.annualcancelbetween AS VARCHAR) AS value,
       'measure text is not a plain decimal number' AS reason
FROM customer_growth_export e JOIN win_loaded ON e.source_file = win_loaded.path WHERE e.annualcancelbetween IS NOT NULL AND NOT regexp_full_match(trim(e.annualcancelbetween), '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL
SELECT e.source_file, e.row_idx, 'prgcountend' AS column_name, CAST(e.prgcountend AS VARCHAR) AS value,
       'measure text is not a plain decimal number' AS reason
FROM customer_growth_export e JOIN win_loaded ON e.source_file = win_loaded.path WHERE e.prgcountend IS NOT NULL AND NOT regexp_full_match(trim(e.prgcountend), '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL
SELECT e.source_file, e.row_idx, 'accountcountend' AS column_name, CAST(e.accountcountend AS VARCHAR) AS value,
       'measure text is not a plain decimal number' AS reason
FROM customer_growth_export e JOIN win_loaded ON e.source_file = win_loaded.path WHERE e.accountcountend IS NOT NULL AND NOT regexp_full_match(trim(e.accountcountend), '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL
SELECT e.source_file, e.row_idx, 'annualend' AS column_name, CAST(e.annualend AS VARCHAR) AS value,
       'measure text is not a plain decimal number' AS reason
FROM customer_growth_export e JOIN win_loaded ON e.source_file = win_loaded.path WHERE e.annualend IS NOT NULL AND NOT regexp_full_match(trim(e.annualend), '[+-]?[0-9]+(\.[0-9]+)?')
