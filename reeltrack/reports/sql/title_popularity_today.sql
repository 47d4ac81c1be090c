WITH previous AS (
    SELECT content_id, popularity FROM fact_popularity_backfill
    WHERE load_date < (SELECT today FROM latest_day)
    QUALIFY load_date = max(load_date) OVER (PARTITION BY content_id)
)
SELECT
    content_id,
    fact_today.popularity AS popularity_today,
    rank AS rank_today,
    rank_change AS rank_change_today,
    previous.popularity AS popularity_yesterday,
    if(rank_change <> 0, printf('%+d', -rank_change), '') AS change_display
FROM fact_today FULL JOIN previous USING (content_id)
WHERE content_id IN (SELECT content_id FROM content_detail)
