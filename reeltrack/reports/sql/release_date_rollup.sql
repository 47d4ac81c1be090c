WITH placed AS (
    SELECT *, year(released)::INT AS year, quarter(released)::INT AS quarter_no, month(released)::INT AS month_no
    FROM titles
)
SELECT
    CASE grouping(year, quarter_no, month_no)
        WHEN 7 THEN 'all' WHEN 3 THEN if(year IS NULL, 'unknown', 'year') WHEN 1 THEN 'quarter' ELSE 'month'
    END AS level,
    year,
    quarter_no,
    month_no,
    count(*) AS title_count,
    sum(budget)::BIGINT AS total_budget,
    sum(revenue)::BIGINT AS total_revenue,
    (coalesce(total_revenue, 0) - total_budget) / nullif(total_budget, 0) AS roi
FROM placed
GROUP BY ROLLUP (year, quarter_no, month_no)
HAVING year IS NOT NULL OR grouping(quarter_no) = 1
