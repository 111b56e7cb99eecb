SELECT * FROM page_pairs
