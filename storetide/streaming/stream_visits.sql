-- The visits in the timely sightings.
SELECT mac, in_time, out_time, stay_time FROM source_visits WHERE source = 'timely'
