-- What the weekly route load looks for and finds, per branch and Sunday
WITH wanted AS (
    SELECT DISTINCT split_part(path, '/', 2) AS branch, unnest(generate_series(DATE '2024-01-07', DATE '2024-06-30', INTERVAL 7 DAY))::DATE AS week_start
    FROM landed_files WHERE starts_with(path, 'reports/')
), named AS (
    SELECT *, 'reports/' || branch || '/completed_wo_by_route/completed_wo_by_route_' || strftime(week_start, '%Y-%m-%d') AS looked_for
    FROM wanted
), found AS (
    SELECT branch, week_start, looked_for, count(path) AS candidates, max(path) AS path
    FROM named LEFT JOIN landed_files ON starts_with(path, looked_for) GROUP BY ALL
)
SELECT branch, week_start, looked_for, candidates, path,
       (SELECT count(*) FROM route_completions_export WHERE source_file = path) AS appended_rows,
       sum(candidates) OVER (PARTITION BY week_start) = 0 AS run_fails
FROM found
