SELECT * FROM matched_ids WHERE error IS NULL
