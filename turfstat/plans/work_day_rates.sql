-- Per week, technician and service: days worked, dollars, square feet and jobs per day
WITH lk AS (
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
wdr0 AS (
    SELECT lastupdateddate, employeenumber,
           min(emplastname || '-' || empfirstname) AS technician, min(empfirstname) AS empfirstname,
           min(emplastname) AS emplastname, min(service) AS service,
           count(DISTINCT completeddate) AS day_worked,
           CAST(sum(CAST(completedamount AS DECIMAL(38,10))) AS DECIMAL(16,2)) AS total_dollar,
           CAST(CAST(sum(measurement) AS VARCHAR) AS DECIMAL(16,2)) AS sqft,
           count(DISTINCT woheaderid) AS jobs,
           count(DISTINCT CASE WHEN eventname IS NOT NULL AND NOT lower(eventname) LIKE 'recall%' THEN woheaderid END) AS adj,
           count(DISTINCT CASE WHEN lower(eventname) LIKE 'recall%' THEN woheaderid END) AS special_jobs
    FROM w
    GROUP BY lastupdateddate, employeenumber, lower(rtrim(emplastname || '-' || empfirstname)),
             lower(rtrim(empfirstname)), lower(rtrim(emplastname)), lower(rtrim(service))
), wdr AS (
    SELECT lastupdateddate, employeenumber, technician, empfirstname, emplastname, service, day_worked, total_dollar,
           CASE WHEN (day_worked * 100) IS NULL OR (day_worked * 100) = 0 OR (CAST((total_dollar) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(CAST(sign(CAST((total_dollar) * 100 AS HUGEINT)) * sign(day_worked * 100) * ((200 * abs(CAST((total_dollar) * 100 AS HUGEINT)) + abs(day_worked * 100)) // (2 * abs(day_worked * 100))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) END AS dollar_per_day,
           CASE WHEN (day_worked * 100000) IS NULL OR (day_worked * 100000) = 0 OR (CAST((sqft) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(CAST(sign(CAST((sqft) * 100 AS HUGEINT)) * sign(day_worked * 100000) * ((200 * abs(CAST((sqft) * 100 AS HUGEINT)) + abs(day_worked * 100000)) // (2 * abs(day_worked * 100000))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) END AS sqft_per_day,
           CASE WHEN (day_worked * 100) IS NULL OR (day_worked * 100) = 0 OR (jobs * 100) IS NULL THEN NULL ELSE CAST(CAST(sign(jobs * 100) * sign(day_worked * 100) * ((200 * abs(jobs * 100) + abs(day_worked * 100)) // (2 * abs(day_worked * 100))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) END AS job_per_day,
           CASE WHEN (day_worked * 100) IS NULL OR (day_worked * 100) = 0 OR (adj * 100) IS NULL THEN NULL ELSE CAST(CAST(sign(adj * 100) * sign(day_worked * 100) * ((200 * abs(adj * 100) + abs(day_worked * 100)) // (2 * abs(day_worked * 100))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) END AS adjust_job_per_day,
           special_jobs
    FROM wdr0
)
SELECT * FROM wdr
