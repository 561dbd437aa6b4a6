-- The visits in the events table.
SELECT TRY_CAST(mac AS BIGINT) AS mac, in_time, out_time, stay_time FROM source_visits WHERE source = 'events'
