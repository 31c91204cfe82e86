with legs as (
    select travel_id, a.travel_stop_number as start_stop, b.travel_stop_number as end_stop
    from travel_route a join travel_route b using (travel_id)
    where start_stop < end_stop
),
capacity as (select travel_id, count(*) as seats from seat group by all),
taken as (
    select travel_id, start_stop, end_stop, count(distinct seat_id) as taken
    from (select distinct travel_id, start_stop, end_stop from legs)
    join seat using (travel_id)
    join seat_reservation using (seat_id)
    where status in ('HELD', 'PURCHASED')
        and start_stop_number < end_stop and end_stop_number > start_stop
    group by all
)
select legs.*, coalesce(seats, 0)::int as total_seats,
    (coalesce(seats, 0) - coalesce(taken, 0))::int as available_seats
from legs
left join capacity using (travel_id)
left join taken using (travel_id, start_stop, end_stop)
