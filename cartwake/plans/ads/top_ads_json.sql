SELECT * FROM top_ads_entries
