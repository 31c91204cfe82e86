with hops as (
    select travel_id, travel_stop_number as from_stop, travel_station_stop_id as from_station_id,
        lead(travel_station_stop_id) over route as to_station_id,
        lead(travel_distance) over route - travel_distance as km
    from travel_route
    window route as (partition by travel_id order by travel_stop_number)
),
shares as (
    select hops.*, ticket_price::double * km / sum(km) over ride as revenue
    from ticket t
    join travel_route a on a.travel_id = t.travel_id and a.travel_stop_number = start_stop_number
    join travel_route b on b.travel_id = t.travel_id and b.travel_stop_number = end_stop_number
    join hops on hops.travel_id = t.travel_id
        and from_stop >= start_stop_number and from_stop < end_stop_number
    where ticket_status = 'PAID' and ticket_price is not null
    window ride as (partition by ticket_id)
    qualify bool_and(coalesce(km > 0, false)) over ride
)
select from_station_id, to_station_id, count(*) as passages, sum(km)::bigint as passenger_km,
    sum(revenue) as revenue
from shares
group by all
