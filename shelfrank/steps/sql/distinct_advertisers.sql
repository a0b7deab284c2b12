SELECT DISTINCT advertiser_id FROM top_product_df
