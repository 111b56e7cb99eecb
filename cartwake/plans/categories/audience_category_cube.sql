WITH described AS (
    SELECT click_category_id, user_id, coalesce(gender, 'UNKNOWN') AS gender, coalesce(age_band, 'UNKNOWN') AS age_band,
        coalesce(professional, 'UNKNOWN') AS professional
    FROM typed_actions LEFT JOIN user_labels USING (user_id)
    WHERE kind = 'click'
)
SELECT click_category_id, coalesce(gender, 'ALL') AS gender, coalesce(age_band, 'ALL') AS age_band,
    coalesce(professional, 'ALL') AS professional, count(*) AS click_count, count(DISTINCT user_id) AS users
FROM described
GROUP BY click_category_id, CUBE (described.gender, described.age_band, described.professional)
