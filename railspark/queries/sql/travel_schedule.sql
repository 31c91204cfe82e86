with calls as (
    select * from travel_route join station on station_id = travel_station_stop_id
)
select travel_id, travel_train, travel_departure, travel_stop_number, station_name, station_city,
    travel_distance as distance_from_start_km, travel_price as price_from_start,
    travel_departure + to_minutes(coalesce(arrival_offset, 0)) as scheduled_arrival,
    travel_departure + to_minutes(coalesce(departure_offset, 0)) as scheduled_departure
from calls join travel using (travel_id)
