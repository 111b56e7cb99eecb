SELECT from_page, to_page, count(*) AS transitions FROM page_pairs GROUP BY ALL
