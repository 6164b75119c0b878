WITH store AS (SELECT * FROM saved_flashes),
-- include: box_history
