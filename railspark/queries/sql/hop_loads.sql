with paid as (select * from ticket where ticket_status = 'PAID'),
capacity as (select travel_id, count(*) as seats from seat group by all),
hops as (
    select travel_id, travel_stop_number as from_stop,
        lead(travel_stop_number) over (partition by travel_id order by travel_stop_number)
            as to_stop
    from travel_route
    qualify to_stop is not null
)
select hops.*, count(ticket_id) as passengers, count(seat_id) as seated_passengers,
    coalesce(seats, 0) as total_seats, count(ticket_id) / seats as load_factor
from hops
left join capacity using (travel_id)
left join paid on paid.travel_id = hops.travel_id
    and start_stop_number <= from_stop and end_stop_number >= to_stop
group by hops.travel_id, from_stop, to_stop, seats
