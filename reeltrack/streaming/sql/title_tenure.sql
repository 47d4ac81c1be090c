WITH stays AS (
    SELECT
        content_id,
        min(first_day) AS first_day,
        max(last_day) AS last_day,
        sum(days_listed)::INT AS days_listed,
        count(*)::INT AS streaks,
        max(days_listed) AS longest_streak
    FROM list_streaks
    GROUP BY content_id
), peaks AS (
    SELECT
        content_id,
        max(popularity) AS peak_popularity,
        first(load_date ORDER BY popularity DESC, load_date) AS peak_day
    FROM listings
    WHERE popularity IS NOT NULL
    GROUP BY content_id
)
SELECT * FROM stays LEFT JOIN peaks USING (content_id)
