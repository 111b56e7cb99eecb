WITH items AS (SELECT condition_name, unnest(flow[:-2]) AS one, unnest(flow[2:]) AS other FROM conditions),
hops AS (
    SELECT DISTINCT condition_name, try_cast(one AS BIGINT) AS from_page, try_cast(other AS BIGINT) AS to_page
    FROM items
    WHERE from_page::VARCHAR = one AND to_page::VARCHAR = other
)
SELECT *, (SELECT count(*) FROM user_visit_action WHERE page_id = from_page) AS from_visits,
    (SELECT count(*) FROM user_visit_action WHERE page_id = to_page) AS to_visits
FROM hops
