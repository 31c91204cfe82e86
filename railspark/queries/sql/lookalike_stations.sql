select station_id, station_name, first(station_id) over alike as original_id,
    first(station_name) over alike as original_name
from station
window alike as (
    partition by replace(strip_accents(lower(trim(station_name, ' '))), 'ł', 'l')
    order by station_id
)
qualify station_id <> original_id
