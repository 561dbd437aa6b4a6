-- The visits in the timely sightings, per date of their start.
SELECT make_timestamp(in_time * 1000000)::DATE AS visit_date, count(*) AS customer_num,
       avg((stay_time <= 180)::INTEGER) AS jump_out_rate, avg((stay_time >= 1200)::INTEGER) AS deep_in_rate,
       avg(stay_time) AS avg_stay_time
FROM source_visits
WHERE source = 'timely'
GROUP BY visit_date
