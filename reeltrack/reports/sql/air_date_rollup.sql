WITH placed AS (
    SELECT *, year(aired)::INT AS year, quarter(aired)::INT AS quarter_no, month(aired)::INT AS month_no
    FROM dated_episodes
)
SELECT
    CASE grouping(year, quarter_no, month_no)
        WHEN 7 THEN 'all' WHEN 3 THEN if(year IS NULL, 'unknown', 'year') WHEN 1 THEN 'quarter' ELSE 'month'
    END AS level,
    year,
    quarter_no,
    month_no,
    count(*) AS episode_count,
    sum(runtime_minutes)::BIGINT AS total_runtime,
    ((floor(sum(average_rating::VARCHAR::DECIMAL(22, 16)) * 20)::BIGINT + count(average_rating))
        // (2 * nullif(count(average_rating), 0))) / 10 AS avg_series_score,
    sum(vote_count)::BIGINT AS episode_votes
FROM placed
GROUP BY ROLLUP (year, quarter_no, month_no)
HAVING year IS NOT NULL OR grouping(quarter_no) = 1
