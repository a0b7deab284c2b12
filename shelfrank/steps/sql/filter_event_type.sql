SELECT * FROM ads_views WHERE type = 'click'
