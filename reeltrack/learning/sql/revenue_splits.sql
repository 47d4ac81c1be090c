SELECT
    content_id,
    if(revenue > 0, if(released >= DATE '2022-01-01', 'test', 'train'), 'unknown') AS split,
    budget,
    revenue
FROM titles
WHERE budget > 0
