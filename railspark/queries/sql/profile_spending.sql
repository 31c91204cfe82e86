select profile_first_name, profile_last_name, count(*) as tickets_count,
    sum(ticket_price)::decimal(20, 2) as total_spent
from ticket join passenger_profile using (profile_id)
group by profile_id, profile_first_name, profile_last_name
