select travel_id, a.travel_stop_number as start_stop, b.travel_stop_number as end_stop,
    a.travel_station_stop_id as from_station_id, b.travel_station_stop_id as to_station_id,
    (b.travel_price - a.travel_price)::decimal(10, 2) as price,
    b.travel_distance - a.travel_distance as distance_km
from travel_route a join travel_route b using (travel_id)
where start_stop < end_stop
