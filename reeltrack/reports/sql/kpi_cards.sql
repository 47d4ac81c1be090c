SELECT
    coalesce(type_display, 'All') AS type_display,
    count(DISTINCT content_id) AS total_content,
    count(*) FILTER (kpi = 'quick_watch') AS quick_watch,
    count(*) FILTER (kpi = 'binge_worthy') AS binge_worthy,
    count(*) FILTER (kpi = 'global_reach') AS global_reach,
    count(*) FILTER (kpi = 'oncoming') AS oncoming,
    nullif(count(DISTINCT content_id) FILTER (rank_change < 0), 0) AS contents_raise
FROM titles
LEFT JOIN kpi_title_lists USING (content_id)
LEFT JOIN fact_today USING (content_id)
GROUP BY ROLLUP (titles.type_display)
