select * exclude (start_stop_number, end_stop_number, ticket_id)
from seat_reservation
where status in ('HELD', 'PURCHASED')
