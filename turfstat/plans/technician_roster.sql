-- Distinct technicians per service over every stored week, first names cleaned for matching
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
cleaned AS (
    SELECT service, employeenumber, emplastname || '-' || empfirstname AS technician,
           CASE WHEN empfirstname IS NULL THEN NULL
                WHEN regexp_matches(empfirstname, '\pL') THEN substr(empfirstname, strpos(empfirstname, regexp_extract(empfirstname, '\pL')))
                ELSE substr(rtrim(empfirstname), 1, greatest(length(rtrim(empfirstname)) - 1, 0)) END AS empfirstname,
           emplastname
    FROM w
), roster AS (
    SELECT min(service) AS service, employeenumber, min(technician) AS technician, min(empfirstname) AS empfirstname,
           min(emplastname) AS emplastname
    FROM cleaned
    GROUP BY lower(rtrim(service)), employeenumber, lower(rtrim(technician)), lower(rtrim(empfirstname)), lower(rtrim(emplastname))
)
SELECT * FROM roster
