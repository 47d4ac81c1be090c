WITH links AS (
    SELECT 'company' AS kind, content_id, company_id AS org_id FROM content_production
    UNION
    SELECT 'network', content_id, network_id FROM content_network
)
SELECT * FROM links SEMI JOIN content_detail USING (content_id) WHERE org_id IS NOT NULL
