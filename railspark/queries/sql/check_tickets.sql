with logged as (select distinct * from row_change where target_table = 'ticket'),
changes as (
    select change_id, changed_at, change_kind, new_status, price, null::bigint as ticket_id,
        travel_id, seat_id, start_stop_number, end_stop_number
    from logged
    where change_kind = 'INSERT'
    union all
    select change_id, changed_at, change_kind, new_status, null, t.ticket_id,
        t.travel_id, t.seat_id, t.start_stop_number, t.end_stop_number
    from logged left join ticket t on t.ticket_id = logged.ticket_id
    where change_kind = 'UPDATE'
),
judged as (
    select c.*, case
        when a.travel_id is null then 'START_MISSING'
        when b.travel_id is null then 'END_MISSING'
        when end_stop_number <= start_stop_number then 'STOP_ORDER'
        when travel_departure < changed_at then 'DEPARTED'
        when seat.travel_id <> c.travel_id then 'SEAT_MISMATCH'
    end as reason
    from changes c
    left join travel_route a
        on a.travel_id = c.travel_id and a.travel_stop_number = start_stop_number
    left join travel_route b
        on b.travel_id = c.travel_id and b.travel_stop_number = end_stop_number
    left join travel on travel.travel_id = c.travel_id
    left join seat on seat.seat_id = c.seat_id
)
select change_id, travel_id, change_kind,
    if(change_kind = 'UPDATE' and ticket_id is null, 'NO_TICKET', reason) as reason
from judged
