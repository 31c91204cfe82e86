with purchases as (
    select *, count(*) over (partition by ticket_id) as links
    from seat_reservation
    where status = 'PURCHASED'
)
select case
    when t.ticket_id is null then 'NO_TICKET'
    when links > 1 then 'SHARED_TICKET'
    when ticket_status is distinct from 'PAID' then 'NOT_PAID'
    when t.seat_id is distinct from p.seat_id or t.profile_id is distinct from p.profile_id
        or t.start_stop_number is distinct from p.start_stop_number
        or t.end_stop_number is distinct from p.end_stop_number then 'MISMATCH'
end as finding, reservation_id, p.ticket_id
from purchases p left join ticket t on t.ticket_id = p.ticket_id
where finding is not null
union all
select 'NO_RESERVATION', null, ticket_id
from ticket anti join purchases using (ticket_id)
where ticket_status = 'PAID' and seat_id is not null
