with totals as (
    select profile_id, sum(ticket_price)::decimal(20, 2) as total_spent from ticket group by all
),
above as (
    select * from totals qualify total_spent * count(total_spent) over () > sum(total_spent) over ()
)
select profile_first_name, profile_last_name, total_spent
from above join passenger_profile using (profile_id)
