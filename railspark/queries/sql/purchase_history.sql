select user_email, profile_first_name, profile_last_name, travel_train, ticket_price, departure_date
from ticket
join passenger_profile using (profile_id)
join user_account using (user_id)
join travel using (travel_id)
