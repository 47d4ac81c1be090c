SELECT
    content_id,
    primary_title,
    average_rating,
    vote_count,
    (dense_rank() OVER (ORDER BY coalesce(vote_count, 0)))::INT AS gem_rank
FROM titles
WHERE average_rating >= 7
