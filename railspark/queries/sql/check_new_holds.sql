with inserts as (
    select distinct * from row_change
    where target_table = 'seat_reservation' and change_kind = 'INSERT'
)
select change_id, new_status,
    if(new_status = 'HELD' and expires_at is null, changed_at + interval 15 minute, expires_at)
        as expires_at,
    case when new_status = 'HELD' and inserts.expires_at <= changed_at + interval 1 minute
        then 'EXPIRY_TOO_SOON' end as reason
from inserts
