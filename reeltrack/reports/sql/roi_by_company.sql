WITH totals AS (
    SELECT
        org_id,
        org_name,
        count(*) AS title_count,
        sum(budget) AS spent,
        sum(revenue) AS earned,
        coalesce(earned, 0) - spent AS gain,
        (abs(gain) * 2000 + abs(spent)) // nullif(2 * abs(spent), 0) AS tenths
    FROM bridge_content_organisations
    JOIN dim_organisations USING (kind, org_id)
    JOIN titles USING (content_id)
    WHERE kind = 'company'
    GROUP BY org_id, org_name
)
SELECT
    org_id AS company_id,
    org_name AS company_name,
    title_count,
    spent::BIGINT AS total_budget,
    earned::BIGINT AS total_revenue,
    gain / nullif(spent, 0) AS roi,
    if(roi < 0 AND tenths > 0, '-%', '%') || (tenths // 10) || '.' || (tenths % 10) AS roi_percent
FROM totals
