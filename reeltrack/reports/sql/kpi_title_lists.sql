WITH rules AS (
    SELECT content_id, primary_title, average_rating, unnest([
        if(runtime_minutes <= 90 AND average_rating >= 7, 'quick_watch', NULL),
        if(average_rating >= 7 AND total_runtime BETWEEN 1 AND 480 AND avg_episode_runtime BETWEEN 1 AND 45,
            'binge_worthy', NULL),
        if(revenue >= 500000000, 'global_reach', NULL),
        if(released > (SELECT today FROM latest_day), 'oncoming', NULL)
    ]) AS kpi
    FROM titles JOIN series_runtime_columns USING (content_id)
)
SELECT kpi, content_id, primary_title, average_rating FROM rules WHERE kpi IS NOT NULL
