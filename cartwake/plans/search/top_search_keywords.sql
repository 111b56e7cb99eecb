SELECT action_day, keyword, count(*) AS searches, count(DISTINCT user_id) AS users,
    row_number() OVER (PARTITION BY action_day ORDER BY count(*) DESC, keyword)::INT AS rank
FROM searches
GROUP BY action_day, keyword
QUALIFY rank <= 10
