SELECT seq, if(type = 'click', 1, 0) AS click, if(type = 'impression', 1, 0) AS impression
FROM ads_views
