with stops as (
    select *, lead(travel_price) over route as next_price,
        lead(travel_distance) over route as next_distance,
        lead(arrival_offset) over route as next_arrival
    from travel_route
    window route as (partition by travel_id order by travel_stop_number)
)
select travel_id, count(travel_stop_number) as stop_count,
    stop_count = 0 or (min(travel_stop_number) = 1 and max(travel_stop_number) = stop_count)
        as numbered_densely,
    count(travel_station_stop_id) - count(distinct travel_station_stop_id) as repeated_stations,
    count(*) filter (next_price < travel_price) as price_drops,
    count(*) filter (next_distance < travel_distance) as distance_drops,
    count(*) filter (next_arrival < departure_offset) as time_reversals
from travel left join stops using (travel_id)
group by travel_id
