WITH votes AS (
    SELECT event_id, sector, COLUMNS('(.*)_filter_probability') IS DISTINCT FROM 0 AS '\1' FROM detector_events
),
counted AS (
    SELECT *, count(*) FILTER (rejects) OVER (PARTITION BY event_id) AS n_votes
    FROM (UNPIVOT votes ON COLUMNS(* EXCLUDE (event_id, sector)) INTO NAME filter_name VALUE rejects)
)
SELECT sector, filter_name, count(*) AS n_events, count(*) FILTER (n_votes = 0) AS n_passed,
       count(*) FILTER (rejects) AS n_rejected, count(*) FILTER (rejects AND n_votes = 1) AS n_only,
       n_rejected / n_events AS rejected_share
FROM counted
GROUP BY sector, filter_name
