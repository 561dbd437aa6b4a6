-- The visits in the log files.
SELECT mac, in_time, out_time, stay_time FROM source_visits WHERE source = 'lines'
