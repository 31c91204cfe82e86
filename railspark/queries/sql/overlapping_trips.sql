with trips as (
    select ticket_id, profile_id, t.travel_id, a.travel_station_stop_id as from_station,
        b.travel_station_stop_id as to_station,
        travel_departure + to_minutes(a.departure_offset) as boards_at,
        travel_departure + to_minutes(b.arrival_offset) as arrives_at
    from ticket t
    join travel using (travel_id)
    join travel_route a on a.travel_id = t.travel_id and a.travel_stop_number = start_stop_number
    join travel_route b on b.travel_id = t.travel_id and b.travel_stop_number = end_stop_number
    where ticket_status = 'PAID'
),
forward as (select * from trips where boards_at < arrives_at)
select own.ticket_id, profile_id, own.boards_at, own.arrives_at, count(*) as overlap_count
from forward own join forward other using (profile_id)
where own.ticket_id <> other.ticket_id
    and own.boards_at < other.arrives_at and other.boards_at < own.arrives_at
group by all
