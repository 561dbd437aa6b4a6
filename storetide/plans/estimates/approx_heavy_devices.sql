-- The macs with at least a thousandth of the sightings.
SELECT mac, count(*) AS sightings, (SELECT count(*) FROM sighting_rows) AS total
FROM sighting_rows
GROUP BY mac
HAVING count(*) * 1000 >= total
