SELECT page_id, count(*) AS visits FROM report_actions GROUP BY ALL
