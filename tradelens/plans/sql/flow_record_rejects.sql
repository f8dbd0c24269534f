-- needs: flows
-- Feed rows that cannot be assigned to a figure.
SELECT record_id, any_value(reason) AS reason, any_value(reporter) AS reporter, any_value(raw_flow) AS flow,
    any_value(raw_hs_code) AS hs_code, any_value(value_text) AS value_text, any_value(received_at) AS received_at
FROM feed_checked WHERE reason IS NOT NULL GROUP BY record_id
