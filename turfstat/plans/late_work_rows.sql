-- Work rows dated outside the week named by their export's file name
WITH r AS (
    SELECT *, CAST(try_strptime(regexp_extract(source_file, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx$', 1), '%Y-%m-%d') AS DATE) AS week_start
    FROM work_orders
    WHERE regexp_full_match(source_file, 'fieldops/[^/]+/stwtfin/complete_work_order_[0-9]{4}-[0-9]{2}-[0-9]{2}\.xlsx')
)
SELECT source_file, row_idx, woheaderid, employeenumber, completeddate, week_start,
       CAST(completeddate - week_start AS INTEGER) AS days_from_start
FROM r WHERE week_start IS NOT NULL AND completeddate IS NOT NULL
  AND (completeddate < week_start OR completeddate > week_start + 6)
