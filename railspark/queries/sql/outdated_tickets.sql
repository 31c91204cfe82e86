with compared as (
    select t.*, a.travel_id is not null as has_start, b.travel_id is not null as has_end,
        travel_departure + to_minutes(a.departure_offset) as scheduled_departure
    from ticket t
    left join travel using (travel_id)
    left join travel_route a
        on a.travel_id = t.travel_id and a.travel_stop_number = start_stop_number
    left join travel_route b
        on b.travel_id = t.travel_id and b.travel_stop_number = end_stop_number
    where ticket_status = 'PAID'
)
select ticket_id, travel_id, user_email, case
    when not has_start then 'START_REMOVED'
    when not has_end then 'END_REMOVED'
    when scheduled_departure < departure_date then 'LEAVES_EARLIER'
    when scheduled_departure > departure_date then 'LEAVES_LATER'
end as finding, departure_date, scheduled_departure
from compared
left join passenger_profile using (profile_id)
left join user_account using (user_id)
where finding is not null
