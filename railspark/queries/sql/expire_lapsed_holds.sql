with swept as (
    select *, coalesce(status = 'HELD' and expires_at < timestamp '2025-02-10 09:00:00', false)
        as expired_now
    from seat_reservation
)
select reservation_id, seat_id, expires_at, if(expired_now, 'EXPIRED', status) as status,
    expired_now
from swept
