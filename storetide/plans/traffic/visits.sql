-- The visits in the probe log.
SELECT mac, in_time, out_time, stay_time FROM log_visits
