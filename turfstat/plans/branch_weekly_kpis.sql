-- Per branch and week: technicians, jobs, dollars and days against the branch's payroll hours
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
hfiles AS (
    SELECT path, CAST(try_strptime(regexp_extract(path, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx$', 1), '%Y-%m-%d') AS DATE) AS week_start
    FROM landed_files
    WHERE regexp_full_match(path, 'fieldops/[^/]+/stwtfin/work_hours_[0-9]{4}-[0-9]{2}-[0-9]{2}\.xlsx')
), g AS (
    SELECT c.source_file, c.row_idx, c.cells, f.week_start
    FROM timesheet_cells c JOIN hfiles f ON c.source_file = f.path AND f.week_start IS NOT NULL
), per_file AS (
    SELECT source_file, max(row_idx) AS last_row,
           list_transform(any_value(cells) FILTER (WHERE row_idx = 3),
                          lambda x, i: CASE WHEN i IN (2, 4, 5) THEN NULL ELSE x END) AS header
    FROM g GROUP BY source_file
), pos AS (
    SELECT source_file, last_row,
           list_position(header, 'TUE') AS p_tue, list_position(header, 'WED') AS p_wed,
           list_position(header, 'THU') AS p_thu, list_position(header, 'FRI') AS p_fri,
           list_position(header, 'SAT') AS p_sat, list_position(header, 'REG') AS p_reg,
           list_position(header, 'OT1') AS p_ot1, list_position(header, 'OT2') AS p_ot2,
           list_position(header, 'OT3') AS p_ot3, list_position(header, 'UNPAID') AS p_unpaid,
           list_position(header, 'TOTAL') AS p_total
    FROM per_file
), cellv AS (
    SELECT g.source_file, g.row_idx, g.week_start,
           g.cells[1] AS code_t, g.cells[3] AS name_t,
           [g.cells[6], g.cells[7], g.cells[p.p_tue], g.cells[p.p_wed], g.cells[p.p_thu], g.cells[p.p_fri],
            g.cells[p.p_sat], g.cells[p.p_reg], g.cells[p.p_ot1], g.cells[p.p_ot2], g.cells[p.p_ot3],
            g.cells[p.p_unpaid], g.cells[p.p_total]] AS hours_t,
           (p.p_tue IS NULL OR p.p_wed IS NULL OR p.p_thu IS NULL OR p.p_fri IS NULL OR p.p_sat IS NULL
            OR p.p_reg IS NULL OR p.p_ot1 IS NULL OR p.p_ot2 IS NULL OR p.p_ot3 IS NULL OR p.p_unpaid IS NULL
            OR p.p_total IS NULL) AS lacks_label
    FROM g JOIN pos p ON g.source_file = p.source_file
    WHERE g.row_idx > 3 AND g.row_idx < p.last_row
), parsed AS (
    SELECT *,
           list_transform(hours_t, lambda t: CASE WHEN t IS NULL OR t = '' THEN 0.0 ELSE TRY_CAST(trim(t) AS DOUBLE) END) AS h,
           len(list_filter(hours_t, lambda t: t IS NOT NULL AND t <> ''
                 AND NOT regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) AS bad_cells
    FROM cellv
), rejected AS (
    SELECT DISTINCT source_file FROM parsed WHERE bad_cells > 0 OR lacks_label
),
h AS (
SELECT CASE WHEN code_t IS NULL OR code_t = '' THEN '0' ELSE code_t END AS emp_code,
       CASE WHEN name_t IS NULL OR name_t = '' THEN '0' ELSE name_t END AS name,
       h[1] AS sun, h[2] AS mon, h[3] AS tue, h[4] AS wed, h[5] AS thur, h[6] AS fri, h[7] AS sat,
       h[8] AS reg, h[9] AS ot1, h[10] AS ot2, h[11] AS ot3, h[12] AS unpaid, h[13] AS total,
       week_start + 6 AS end_of_week, week_start AS start_of_week, week_start AS lastupdateddate,
       source_file, row_idx
FROM parsed
WHERE source_file NOT IN (SELECT source_file FROM rejected)
),
wk AS (
    SELECT split_part(source_file, '/', 2) AS branch, lastupdateddate, CAST(count(DISTINCT employeenumber) AS BIGINT) AS technicians,
           CAST(count(DISTINCT woheaderid) AS BIGINT) AS work_orders, CAST(sum(CAST(completedamount AS DECIMAL(38,10))) AS DECIMAL(16,2)) AS dollars,
           CAST(count(DISTINCT completeddate) AS BIGINT) AS days
    FROM w GROUP BY 1, 2
), hr AS (
    SELECT split_part(source_file, '/', 2) AS branch, lastupdateddate,
           CAST(CAST(sum(reg + ot1 + ot2 + ot3) AS VARCHAR) AS DECIMAL(16,2)) AS payroll_hours
    FROM h GROUP BY 1, 2
)
SELECT wk.branch, wk.lastupdateddate, technicians, work_orders, dollars, days, payroll_hours,
       CASE WHEN (CAST(payroll_hours * 100 AS HUGEINT)) IS NULL OR (CAST(payroll_hours * 100 AS HUGEINT)) = 0 OR (CAST(dollars * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(CAST(sign(CAST(dollars * 100 AS HUGEINT)) * sign(CAST(payroll_hours * 100 AS HUGEINT)) * ((200 * abs(CAST(dollars * 100 AS HUGEINT)) + abs(CAST(payroll_hours * 100 AS HUGEINT))) // (2 * abs(CAST(payroll_hours * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) END AS dollars_per_paid_hour
FROM wk LEFT JOIN hr ON wk.branch = hr.branch AND wk.lastupdateddate = hr.lastupdateddate
