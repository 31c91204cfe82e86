select seat_id, * exclude (seat_id, ticket_id) from seat_reservation
where seat_id in (select seat_id from lookup_request where request_kind = 'SEAT_RESERVATIONS')
