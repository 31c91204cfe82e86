with fares as (
    select travel_train, ticket_price::double as price, b.travel_distance - a.travel_distance as km
    from ticket t
    join travel using (travel_id)
    join travel_route a on a.travel_id = t.travel_id and a.travel_stop_number = start_stop_number
    join travel_route b on b.travel_id = t.travel_id and b.travel_stop_number = end_stop_number
    where ticket_status = 'PAID' and ticket_price is not null and km > 0
)
select travel_train, count(*) as tickets,
    if(count(distinct km) > 1, regr_intercept(price, km), null) as base_fare,
    if(count(distinct km) > 1, regr_slope(price, km), null) as fare_per_km
from fares
group by all
