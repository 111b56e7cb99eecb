SELECT from_page, to_page, count(*) AS transitions,
    (SELECT count(*) FROM report_actions WHERE page_id = from_page) AS visits
FROM report_page_pairs
WHERE (from_page, to_page) IN ((1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7))
GROUP BY from_page, to_page
