-- Detector events with their time and whether all six filters pass them; defines timed.
timed AS (
    SELECT *, integration_start_time + (integration_frame_index::BIGINT + 1) * 1000000 AS time_ns,
           coalesce(preprocessing_filter_probability = 0 AND rts_noise_filter_probability = 0
                    AND ghost_noise_filter_probability = 0 AND hybrid_filter_probability = 0
                    AND jitter_noise_filter_probability = 0 AND stc_filter_probability = 0, false) AS passed
    FROM detector_events
)
