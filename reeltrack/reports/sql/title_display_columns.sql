SELECT
    content_id,
    type_display,
    runtime_minutes,
    coalesce(regexp_replace(printf('%dh %dm', runtime_minutes // 60, runtime_minutes % 60), '^0h | 0m$', ''), '-')
        AS runtime_display,
    if(length(overview) >= 300, left(overview, 300) || '..', overview) AS overview_short,
    coalesce(trailer, '-') AS trailer_display
FROM titles
