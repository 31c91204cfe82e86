with holds as (
    select created_at, status, expires_at > timestamp '2025-02-10 09:00:00' as live,
        (epoch_us(ticket_created_at) - epoch_us(created_at)) / 1e6 as seconds
    from seat_reservation left join ticket using (ticket_id)
)
select created_at::date as hold_date, count(*) as reservations,
    count(*) filter (status = 'PURCHASED') as purchased,
    count(*) filter (status = 'CANCELLED') as cancelled,
    count(*) filter (status = 'EXPIRED' or (status = 'HELD' and not live)) as lapsed,
    count(*) filter (status = 'HELD' and live) as still_held,
    median(seconds) filter (status = 'PURCHASED') as median_seconds_to_pay
from holds
group by all
