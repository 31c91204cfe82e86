select travel_id, station_name, station_city, travel_stop_number, travel_distance, travel_price
from travel_route join station on station_id = travel_station_stop_id
