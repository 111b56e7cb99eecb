FROM imported_top_ads
