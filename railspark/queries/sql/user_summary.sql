select user_account.*, profile_id, profile_first_name, profile_last_name,
    count(ticket_id) as total_tickets,
    count(*) filter (ticket_status = 'PAID') as paid_tickets,
    count(*) filter (ticket_status = 'REFUNDED') as refunded_tickets,
    coalesce(sum(ticket_price) filter (ticket_status = 'PAID'), 0)::decimal(20, 2) as total_spent
from passenger_profile
join user_account using (user_id)
left join ticket using (profile_id)
group by all
