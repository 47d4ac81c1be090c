WITH mentions AS (
    SELECT 'company' AS kind, company_id AS org_id, company_name AS org_name, company_poster AS org_poster
    FROM content_production
    UNION ALL
    SELECT 'network', network_id, network_name, network_poster FROM content_network
)
SELECT * FROM mentions QUALIFY row_number() OVER (PARTITION BY kind, org_id ORDER BY org_name, org_poster) = 1
