SELECT * FROM page_pairs WHERE (from_page, to_page) IN ((1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7))
