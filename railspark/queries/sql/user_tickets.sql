select user_email, ticket_id, departure_date, ticket_price, ticket_status
from ticket
join passenger_profile using (profile_id)
join user_account using (user_id)
where user_email in (select user_email from lookup_request where request_kind = 'USER_TICKETS')
