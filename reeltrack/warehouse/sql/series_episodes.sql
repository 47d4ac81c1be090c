-- The episodes that count for their series: those whose season is known.
SELECT * FROM dated_episodes SEMI JOIN content_season USING (content_id, season_number)
