SELECT user_id, user_id NOT IN (FROM ad_blacklist) AS newly_banned FROM (FROM ad_blacklist UNION FROM offenders)
