WITH totals AS (
    SELECT
        type_display,
        content_id,
        sum(vote_count)::BIGINT AS total_vote,
        sum(budget)::BIGINT AS total_budget,
        sum(revenue)::BIGINT AS total_revenue
    FROM titles
    GROUP BY ROLLUP (type_display, content_id)
), labelled AS (
    SELECT *, list_transform([total_vote, total_budget, total_revenue], lambda n: CASE
        WHEN n < 1000 THEN n::VARCHAR
        WHEN n < 1000000 THEN round(n * 0.001, 1) || 'K'
        WHEN n < 1000000000 THEN round(n * 0.000001, 1) || 'M'
        WHEN n > 1000000000 THEN round(n * 0.000000001, 1) || 'B'
    END) AS labels
    FROM totals
)
SELECT
    * EXCLUDE (labels),
    if(total_vote < 1000000000, labels[1], NULL) AS vote_display,
    '$' || labels[2] AS budget_display,
    '$' || labels[3] AS revenue_display
FROM labelled
