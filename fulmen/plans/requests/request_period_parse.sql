WITH
-- include: parsed_requests
SELECT request_id, kind, period_start, period_end FROM requests
