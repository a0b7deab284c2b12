SELECT advertiser_id, depth, sum(list_sum(counts))::BIGINT AS views,
       sum(list_sum(counts[:depth]))::BIGINT AS covered_views, covered_views / views AS share,
       count(*) FILTER (counts[depth] = counts[depth + 1]) AS tied_cuts
FROM (SELECT advertiser_id, date, list(views ORDER BY views DESC) AS counts
      FROM view_counts GROUP BY ALL),
     unnest([1, 5, 10, 20, 50, 100]) AS depths(depth)
GROUP BY advertiser_id, depth
