SELECT * EXCLUDE (position) FROM published_lists WHERE position <= 20
