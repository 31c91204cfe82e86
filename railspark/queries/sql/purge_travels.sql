with old_travels as (select travel_id from travel where travel_departure < timestamp '2025-01-15'),
old_seats as (select seat_id from seat where travel_id in (from old_travels)),
old_tickets as (
    select ticket_id from ticket
    where travel_id in (from old_travels) or seat_id in (from old_seats)
),
fates as (
    select 'travel' as table_name, travel_id in (from old_travels) as deleted from travel
    union all select 'travel_route', travel_id in (from old_travels) from travel_route
    union all select 'seat', seat_id in (from old_seats) from seat
    union all select 'ticket', ticket_id in (from old_tickets) from ticket
    union all
    select 'seat_reservation', seat_id in (from old_seats) or ticket_id in (from old_tickets)
    from seat_reservation
)
select table_name, count(*) as rows_before, count(*) filter (deleted) as rows_deleted,
    count(*) filter (deleted is not true) as rows_after
from fates
group by all
