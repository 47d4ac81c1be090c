WITH billed AS (
    SELECT content_id, order_no, coalesce(person_name, '') AS name
    FROM bridge_content_person JOIN dim_person USING (person_id)
    WHERE lower(role_type) IN ('actor', 'actress') AND order_no IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY content_id ORDER BY order_no) <= 3
)
SELECT content_id, string_agg(name, ', ' ORDER BY order_no, name) AS top_cast
FROM titles LEFT JOIN billed USING (content_id)
GROUP BY content_id
