select station_name, count(*) as total_travels
from travel_route join station on station_id = travel_station_stop_id
group by all
