select ticket_id, user_email, profile_first_name, profile_last_name, departure_date, ticket_price,
    ticket_status
from ticket
join passenger_profile using (profile_id)
join user_account using (user_id)
