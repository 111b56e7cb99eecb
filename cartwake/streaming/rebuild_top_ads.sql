FROM top_ads_entries
UNION ALL
FROM stored_top_ads ANTI JOIN top_ads_entries USING (store_key, area)
