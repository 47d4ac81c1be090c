SELECT load_date, content_id, rank, popularity, 0 AS rank_change, true AS is_new_joiner, false AS is_leaver
FROM ranked_listings
WHERE load_date = (SELECT today FROM latest_day)
