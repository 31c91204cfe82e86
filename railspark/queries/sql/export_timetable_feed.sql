WITH routes AS (
    SELECT travel_id,
           list((travel_stop_number, station_id, arrival_offset, departure_offset)
                ORDER BY travel_stop_number) AS stops
    FROM travel_route LEFT JOIN station ON station_id = travel_station_stop_id
    GROUP BY travel_id
    HAVING count(*) >= 2 AND count(station_id) = count(*)
       AND count(*) FILTER (arrival_offset < 0 OR departure_offset < 0) = 0
),
trips AS (
    SELECT min(travel_id) AS trip_id, travel_train, count(*) AS runs,
           60 * hour(travel_departure) + minute(travel_departure) AS leaves,
           list_sort(list(DISTINCT strftime(travel_departure, '%Y-%m-%d'))) AS service_dates
    FROM travel JOIN routes USING (travel_id)
    WHERE travel_departure IS NOT NULL
    GROUP BY travel_train, leaves, stops
)
SELECT trip_id, travel_stop_number, travel_train, station_id, station_name,
       printf('%02d:%02d', (leaves + arrival_offset) // 60, (leaves + arrival_offset) % 60)
           AS arrival_time,
       printf('%02d:%02d', (leaves + departure_offset) // 60, (leaves + departure_offset) % 60)
           AS departure_time,
       service_dates, runs
FROM trips
JOIN travel_route ON travel_id = trip_id
JOIN station ON station_id = travel_station_stop_id
