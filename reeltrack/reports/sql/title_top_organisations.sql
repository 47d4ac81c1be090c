WITH named AS (
    SELECT *, rank() OVER (PARTITION BY kind, content_id ORDER BY org_name NULLS LAST) AS place
    FROM bridge_content_organisations JOIN dim_organisations USING (kind, org_id)
)
SELECT
    content_id,
    count(*) FILTER (kind = 'network') AS network_count,
    string_agg(org_name, ', ' ORDER BY org_name) FILTER (kind = 'network' AND place <= 3) AS networks,
    coalesce(networks, '-') AS networks_display,
    count(*) FILTER (kind = 'company') AS company_count,
    string_agg(org_name, ', ' ORDER BY org_name) FILTER (kind = 'company' AND place <= 3) AS production_companies
FROM titles LEFT JOIN named USING (content_id)
GROUP BY content_id
