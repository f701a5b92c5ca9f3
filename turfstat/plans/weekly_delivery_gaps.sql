-- Branch-weeks of 2024-01-07 to 2024-06-30 missing any of the three weekly exports
WITH routed AS (
WITH m AS (
    SELECT path,
           regexp_extract(path, '^fieldops/([^/]+)/stwtfin/', 1) AS branch,
           regexp_extract(path, '/stwtfin/(complete_work_order|material_report|work_hours)_', 1) AS kind,
           regexp_extract(path, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx$', 1) AS d
    FROM landed_files
    WHERE regexp_full_match(path, 'fieldops/[^/]+/stwtfin/(complete_work_order|material_report|work_hours)_[0-9]{4}-[0-9]{2}-[0-9]{2}\.xlsx')
)
SELECT path, branch, kind, CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS week_start,
       CAST(try_strptime(d, '%Y-%m-%d') AS DATE) + 6 AS week_end
FROM m
WHERE try_strptime(d, '%Y-%m-%d') IS NOT NULL
  AND strftime(try_strptime(d, '%Y-%m-%d'), '%Y-%m-%d') = d
), expected AS (
    SELECT b.branch, CAST(wk.week_start AS DATE) AS week_start, k.kind
    FROM (SELECT DISTINCT branch FROM routed) b,
         (SELECT unnest(range(DATE '2024-01-07', DATE '2024-07-01', INTERVAL 7 DAY)) AS week_start) wk,
         (SELECT unnest(['complete_work_order', 'material_report', 'work_hours']) AS kind) k
)
SELECT e.branch, e.week_start, e.kind FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM routed r WHERE r.branch = e.branch AND r.week_start = e.week_start AND r.kind = e.kind)
