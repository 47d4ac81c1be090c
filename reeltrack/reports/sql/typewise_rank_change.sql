WITH ranks AS (
    SELECT
        content_id,
        type_display,
        load_date,
        is_leaver,
        (rank() OVER (PARTITION BY load_date, type_display ORDER BY coalesce(popularity, 0) DESC))::INT AS rank_today
    FROM fact_popularity_backfill JOIN titles USING (content_id)
), compared AS (
    SELECT *, lag(rank_today, 1, 1) OVER (PARTITION BY content_id ORDER BY load_date) AS rank_yesterday FROM ranks
)
SELECT
    content_id,
    type_display,
    rank_today,
    rank_yesterday,
    rank_today - rank_yesterday AS rank_change,
    if(rank_change <> 0, printf('%+d', -rank_change), '') AS change_display
FROM compared
WHERE load_date = (SELECT today FROM latest_day) AND NOT is_leaver
