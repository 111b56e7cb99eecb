SELECT from_page, to_page, count(*) AS transitions, visits, transitions / visits AS rate, rate * 100 AS rate_pct
FROM report_page_pairs
JOIN (SELECT page_id AS from_page, count(*) AS visits FROM report_actions GROUP BY ALL) USING (from_page)
GROUP BY from_page, to_page, visits
