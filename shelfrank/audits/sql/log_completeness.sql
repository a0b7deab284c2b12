SELECT log, wait_hours, count(*) AS events,
       count(*) FILTER (logged_at < date + to_hours(24 + wait_hours)) AS arrived,
       arrived / events AS share
FROM usable_rows, unnest([0, 1, 3, 6, 12, 24, 48, 96, 168]) AS waits(wait_hours)
GROUP BY log, wait_hours
