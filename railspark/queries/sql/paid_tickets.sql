select user_id, ticket.* from ticket join passenger_profile using (profile_id)
where ticket_status = 'PAID'
    and user_id in (select user_id from lookup_request where request_kind = 'PAID_TICKETS')
