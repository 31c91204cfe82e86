with changes as (
    select distinct * from row_change
    where target_table = 'ticket' and change_kind = 'INSERT'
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
select batch_id, count(*) as batch_rows, count(reason) as failed_rows,
    first(change_id order by changed_at, change_id) filter (reason is not null)
        as first_failed_change_id,
    first(reason order by changed_at, change_id) filter (reason is not null) as first_reason,
    if(count(reason) = 0, count(*), 0) as appended_rows
from judged
group by batch_id
