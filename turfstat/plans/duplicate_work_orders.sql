-- Work orders on more than one row of one weekly export
WITH lines AS (
    SELECT source_file, woheaderid, count(*) AS n, min(row_idx) AS first_row
    FROM work_orders
    GROUP BY source_file, woheaderid, accountid, routename, description, eventname, completeddate, measurement,
             employeenumber, empfirstname, emplastname, completedamount, prodamount, emailaddress
)
SELECT source_file, woheaderid, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       min(first_row) AS first_row_idx
FROM lines GROUP BY source_file, woheaderid HAVING sum(n) > 1
