SELECT
    content_id,
    count(e.content_id) AS episode_count,
    ((floor(sum(e.average_rating::VARCHAR::DECIMAL(22, 16)) * 20)::BIGINT + count(e.average_rating))
        // (2 * nullif(count(e.average_rating), 0))) / 10 AS avg_series_score,
    sum(e.vote_count)::BIGINT AS episode_votes,
    CASE
        WHEN episode_votes < 1000 THEN episode_votes::VARCHAR
        WHEN episode_votes < 1000000 THEN round(episode_votes * 0.001, 1) || ' K'
        ELSE round(episode_votes * 0.000001, 1) || ' M'
    END AS episode_votes_display,
    min(aired) AS earliest_air_date,
    max(aired) AS latest_air_date,
    if(type_display = 'Movie', titles.average_rating, avg_series_score) AS score_display
FROM titles LEFT JOIN series_episodes e USING (content_id)
GROUP BY content_id, type_display, titles.average_rating
