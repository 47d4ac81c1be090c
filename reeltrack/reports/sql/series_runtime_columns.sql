WITH runtimes AS (
    SELECT
        content_id,
        titles.runtime_minutes AS own,
        sum(e.runtime_minutes)::BIGINT AS total,
        round(avg(e.runtime_minutes))::INT AS mean
    FROM titles LEFT JOIN series_episodes e USING (content_id)
    GROUP BY ALL
), labelled AS (
    SELECT *, list_transform(
        [total, mean, coalesce(own, mean)],
        lambda n: coalesce(regexp_replace(printf('%dh %dm', n // 60, n % 60), '^0h | 0m$', ''), '-')
    ) AS labels
    FROM runtimes
)
SELECT
    content_id,
    total AS total_runtime,
    mean AS avg_episode_runtime,
    labels[1] AS total_runtime_display,
    labels[2] AS avg_runtime_display,
    labels[3] AS runtime_united
FROM labelled
