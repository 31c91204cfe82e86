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
)
select own.ticket_id, onward.ticket_id as onward_ticket_id, own.to_station as station_id,
    own.arrives_at, onward.boards_at as leaves_at
from trips own
join trips onward on onward.profile_id = own.profile_id and onward.from_station = own.to_station
where onward.travel_id <> own.travel_id
    and onward.boards_at between own.arrives_at and own.arrives_at + interval 240 minute
qualify row_number() over (partition by own.ticket_id order by leaves_at, onward_ticket_id) = 1
