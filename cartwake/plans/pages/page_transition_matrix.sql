SELECT page_id AS from_page, next_page AS to_page, count(*) AS transitions, count(DISTINCT session_id) AS sessions,
    visits, transitions / visits AS rate,
    row_number() OVER (PARTITION BY page_id ORDER BY transitions DESC, next_page)::INT AS rank
FROM (SELECT *, count(*) OVER (PARTITION BY page_id) AS visits FROM session_steps)
WHERE next_page IS NOT NULL
GROUP BY page_id, next_page, visits
