WITH memberships AS (
    SELECT content_id, genre_name FROM genre_links
    UNION ALL SELECT content_id, NULL FROM titles
    UNION ALL SELECT NULL, NULL
)
SELECT
    genre_name,
    count(content_id) AS title_count,
    sum(vote_count)::BIGINT AS total_vote,
    sum(budget)::BIGINT AS total_budget,
    sum(revenue)::BIGINT AS total_revenue,
    (sum(popularity) FILTER (NOT is_leaver))::DECIMAL(20, 2) AS popularity_today,
    nullif(count(*) FILTER (rank_change < 0), 0) AS contents_raise
FROM memberships
LEFT JOIN titles USING (content_id)
LEFT JOIN fact_today USING (content_id)
GROUP BY genre_name
