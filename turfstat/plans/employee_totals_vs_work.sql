-- Monthly completed totals per employee: finance export against the weekly work exports
WITH cand_loaded AS (
    SELECT path, split_part(path, '/', 2) AS branch, 'completed_wo_totals_by_primary_employee_by_service' AS report,
           CAST(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_totals_by_primary_employee_by_service/completed_wo_totals_by_primary_employee_by_service_') + 1, 10), '%Y-%m-%d') AS DATE) AS period
    FROM landed_files
    WHERE split_part(path, '/', 1) = 'reports' AND split_part(path, '/', 3) = 'completed_wo_totals_by_primary_employee_by_service'
      AND split_part(path, '/', 2) <> '' AND starts_with(path, 'reports/' || split_part(path, '/', 2) || '/completed_wo_totals_by_primary_employee_by_service/completed_wo_totals_by_primary_employee_by_service_')
      AND strftime(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_totals_by_primary_employee_by_service/completed_wo_totals_by_primary_employee_by_service_') + 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_totals_by_primary_employee_by_service/completed_wo_totals_by_primary_employee_by_service_') + 1, 10) AND day(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_totals_by_primary_employee_by_service/completed_wo_totals_by_primary_employee_by_service_') + 1, 10), '%Y-%m-%d')) = 1
),
win_loaded AS (
    SELECT branch, period, max(path) AS path FROM cand_loaded GROUP BY branch, period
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
),
lk AS (
    SELECT lower(rtrim(event)) AS k, min(service_type) AS label
    FROM event_service_mapping WHERE event IS NOT NULL GROUP BY 1
), files AS (
    SELECT path, CAST(try_strptime(regexp_extract(path, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx$', 1), '%Y-%m-%d') AS DATE) AS week_start
    FROM landed_files
    WHERE regexp_full_match(path, 'fieldops/[^/]+/stwtfin/complete_work_order_[0-9]{4}-[0-9]{2}-[0-9]{2}\.xlsx')
),
w AS (
SELECT w.accountid, w.woheaderid, w.routename, w.description, w.eventname, w.completeddate, w.measurement,
       w.employeenumber, w.empfirstname, w.emplastname, w.completedamount, w.prodamount, w.emailaddress,
       f.week_start AS lastupdateddate,
       CASE WHEN lk.k IS NOT NULL THEN lk.label
            WHEN lower(w.eventname) LIKE '%lawn%' THEN 'Lawn'
            WHEN lower(w.eventname) LIKE '%flowerbed%' THEN 'Flowerbed'
            WHEN lower(w.eventname) LIKE '%pest%' THEN 'Pest'
            WHEN lower(w.eventname) LIKE '%tree%' THEN 'Tree'
            ELSE 'other' END AS service,
       w.source_file, w.row_idx
FROM work_orders w
JOIN files f ON w.source_file = f.path AND f.week_start IS NOT NULL
LEFT JOIN lk ON lower(rtrim(w.eventname)) = lk.k
),
ec AS (
    SELECT path, split_part(path, '/', 2) AS branch, 'completed_wo_totals_by_primary_employee_by_service' AS report,
           CAST(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_totals_by_primary_employee_by_service/completed_wo_totals_by_primary_employee_by_service_') + 1, 10), '%Y-%m-%d') AS DATE) AS period
    FROM landed_files
    WHERE split_part(path, '/', 1) = 'reports' AND split_part(path, '/', 3) = 'completed_wo_totals_by_primary_employee_by_service'
      AND split_part(path, '/', 2) <> '' AND starts_with(path, 'reports/' || split_part(path, '/', 2) || '/completed_wo_totals_by_primary_employee_by_service/completed_wo_totals_by_primary_employee_by_service_')
      AND strftime(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_totals_by_primary_employee_by_service/completed_wo_totals_by_primary_employee_by_service_') + 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_totals_by_primary_employee_by_service/completed_wo_totals_by_primary_employee_by_service_') + 1, 10) AND day(try_strptime(substr(path, length('reports/' || split_part(path, '/', 2) || '/completed_wo_totals_by_primary_employee_by_service/completed_wo_totals_by_primary_employee_by_service_') + 1, 10), '%Y-%m-%d')) = 1
),
ex AS (SELECT lastupdateddate AS period, employeenumber, sum(completedamount) AS export_amount FROM loaded GROUP BY ALL),
wk AS (
    SELECT date_trunc('month', completeddate) AS period, employeenumber,
           CAST(sum(CAST(completedamount AS DECIMAL(38,10))) AS DECIMAL(16,2)) AS work_amount
    FROM w WHERE completeddate IS NOT NULL
      AND date_trunc('month', completeddate) IN (SELECT period FROM ec)
    GROUP BY ALL
)
SELECT CAST(coalesce(ex.period, wk.period) AS DATE) AS period, coalesce(ex.employeenumber, wk.employeenumber) AS employeenumber,
       ex.export_amount, wk.work_amount, ex.export_amount - CAST(wk.work_amount AS DOUBLE) AS difference
FROM ex FULL OUTER JOIN wk ON ex.period = wk.period AND ex.employeenumber = wk.employeenumber
